"""Licences in texts, recognised by their sentences.

Sentences are reduced to their telling words and looked up among known licence sentences.
What is left of a text is a short row of sentence names, in which ordered rules find whole
licences: a rule is met if its sentences follow each other with no other known sentence
between them.  Everything runs as DataFrame expressions without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licence sentences, with the sentence in lower-case words.
SENTENCES = {
    "mit line": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license"],
    "mit grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"
        " files the software to deal in the software without restriction including without limitation the rights to use copy modify"
        " merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is"
        " furnished to do so subject to the following conditions"
    ],
    "mit notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or"
        " substantial portions of the software",
    ],
    "as is": [
        "the software is provided as is without warranty of any kind express or implied including but not limited to the"
        " warranties of merchantability fitness for a particular purpose and noninfringement"
    ],
    "apache line": ["licensed under the apache license version 2 0", "released under the apache license version 2 0"],
    "apache notice": [
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "the asf licenses this file to you under the apache license version 2 0 the license you may not use this file except in"
        " compliance with the license",
    ],
    "gpl 3 line": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
        "released under the gnu general public license version 3",
    ],
    "gpl grant": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation either version 3 of the license or at your option any later version"
    ],
    "gpl no warranty": [
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty"
        " of merchantability or fitness for a particular purpose"
    ],
    "cc by line": ["licensed under cc by 4 0", "this work is licensed under cc by 4 0"],
    "cc by-sa line": ["licensed under cc by sa 4 0", "this work is licensed under cc by sa 4 0"],
    "cc by-nc line": ["licensed under cc by nc 4 0", "this work is licensed under cc by nc 4 0"],
    "isc grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "0bsd grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "bsd grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following"
        " conditions are met"
    ],
    "bsd source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    ],
    "bsd binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
        " disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd advertising": [
        "all advertising materials mentioning features or use of this software must display the following acknowledgement"
    ],
    "bsd names": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission",
        "the name of the author may not be used to endorse or promote products derived from this software without specific prior"
        " written permission",
    ],
    "bsd as is": [
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including"
        " but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"
    ],
    "mpl notice": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "unlicense grant": ["this is free and unencumbered software released into the public domain"],
    "cc0 waiver": ["to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"],
    "cc0 title": ["cc0 1 0 universal"],
    "zlib grant": [
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and"
        " redistribute it freely subject to the following restrictions"
    ],
    "boost grant": ["distributed under the boost software license version 1 0"],
}

#: Licences in order of preference, each with the sentences that state it, and whether its terms allow any use.
RULES = [
    ("MIT", ["mit grant", "mit notice", "as is"], True),
    ("MIT", ["mit line"], True),
    ("Apache-2.0", ["apache notice"], True),
    ("Apache-2.0", ["apache line"], True),
    ("GPL-3.0-or-later", ["gpl grant"], False),
    ("GPL-3.0-only", ["gpl 3 line"], False),
    ("CC-BY-4.0", ["cc by line"], True),
    ("CC-BY-SA-4.0", ["cc by-sa line"], False),
    ("CC-BY-NC-4.0", ["cc by-nc line"], False),
    ("ISC", ["isc grant"], True),
    ("0BSD", ["0bsd grant"], True),
    ("BSD-4-Clause", ["bsd grant", "bsd source", "bsd binary", "bsd advertising"], True),
    ("BSD-3-Clause", ["bsd grant", "bsd source", "bsd binary", "bsd names"], True),
    ("BSD-2-Clause", ["bsd grant", "bsd source", "bsd binary", "bsd as is"], True),
    ("MPL-2.0", ["mpl notice"], False),
    ("Unlicense", ["unlicense grant"], True),
    ("CC0-1.0", ["cc0 waiver"], True),
    ("CC0-1.0", ["cc0 title"], True),
    ("Zlib", ["zlib grant"], True),
    ("BSL-1.0", ["boost grant"], True),
]


def _state(licence: str, any_use: bool, name: str, *forms: str) -> None:
    """Add wordings of one sentence that states a licence, and its rule if it has none."""
    known = SENTENCES.setdefault(name, [])
    known.extend(form for form in forms if form not in known)
    if (licence, [name], any_use) not in RULES:
        RULES.append((licence, [name], any_use))


_state("MIT", True, "mit line", "under mit", "under mit style", "under expat")
_state("Apache-2.0", True, "apache line", "under apache 2 0", "under apache 2", "under apache software license 2 0", "under asl 2 0")
_state("GPL", False, "gpl line", "under gpl", "under gnu gpl", "under gnu general public license")
_state("ISC", True, "isc line", "under isc")
_state("0BSD", True, "0bsd line", "under 0bsd", "under bsd zero clause")
_state("BSD-3-Clause", True, "bsd 3 line", "under bsd 3 clause", "under 3 clause bsd", "under new bsd", "under modified bsd", "under revised bsd")
_state("BSD-2-Clause", True, "bsd 2 line", "under bsd 2 clause", "under 2 clause bsd", "under simplified bsd", "under freebsd")
_state("BSD", True, "bsd line", "under bsd", "under bsd style")
_state("MPL-2.0", False, "mpl line", "under mozilla public license 2 0", "under mpl 2 0", "under mpl2", "under mplv2")
_state("Unlicense", True, "unlicense line", "under unlicense")
_state("CC0-1.0", True, "cc0 line", "under cc0", "under cc0 1 0", "under cc0 1 0 universal", "under creative commons zero", "under creative commons zero 1 0 universal")
_state("Zlib", True, "zlib line", "under zlib")
_state("BSL-1.0", True, "boost grant", "under boost software license 1 0", "under bsl 1 0")
_state("EPL-2.0", False, "epl line", "under eclipse public license 2 0", "under epl 2 0")

for _short, _long, _versions in [
    ("gpl", "general public license", ["3", "2"]),
    ("lgpl", "lesser general public license", ["3", "2 1"]),
    ("lgpl", "library general public license", ["2"]),
    ("agpl", "affero general public license", ["3"]),
]:
    for _v in _versions:
        _number = _v.replace(" ", ".") if " " in _v else f"{_v}.0"
        _id, _full = f"{_short.upper()}-{_number}", _v if " " in _v else f"{_v} 0"
        _free = f"this program is free software you can redistribute it and or modify it under the terms of the gnu {_long}"
        _by = "as published by the free software foundation"
        _grant = "gpl grant" if _short + _v == "gpl3" else f"{_short} {_v} grant"
        if _grant not in SENTENCES:
            _state(f"{_id}-or-later", False, _grant, f"{_free} {_by} either version {_v} of the license or at your option any later version")
        _state(
            f"{_id}-only", False, f"{_short} {_v} only grant",
            f"{_free} {_by} version {_v} of the license", f"{_free} version {_v} {_by}", f"{_free} version {_v} only {_by}",
        )
        _names = [f"{x} {n}" for x in (f"gnu {_long}", _long, _short, f"gnu {_short}") for n in dict.fromkeys([_v, _full])]
        _names += [f"{x}{_short}{v}{n}" for x in ("", "gnu ") for v in ("", "v") for n in dict.fromkeys([_v, _full])]
        _state(f"{_id}-only", False, f"{_short} {_v} line", *(f"under {n}{only}" for n in _names for only in ("", " only")))
        _later = ("or later", "or any later version", "or at your option any later version", "or newer")
        _state(f"{_id}-or-later", False, f"{_short} {_v} later line", *(f"under {n} {x}" for n in _names for x in _later))

for _short, _long, _any_use in [
    ("by", "attribution", True),
    ("by-sa", "attribution sharealike", False),
    ("by-nc", "attribution noncommercial", False),
    ("by-nd", "attribution noderivatives", False),
    ("by-nc-sa", "attribution noncommercial sharealike", False),
    ("by-nc-nd", "attribution noncommercial noderivatives", False),
]:
    for _v in ("4.0", "3.0", "2.5", "2.0"):
        _name = f"cc {_short} line" if _v == "4.0" else f"cc {_short} {_v} line"
        _forms = [f"under {x}" for x in (f"cc {_short}", f"creative commons {_short}", f"creative commons {_long}", f"cc {_long}")]
        _state(f"CC-{_short.upper()}-{_v}", _any_use, _name, *(f"{x} {_v}".replace("-", " ").replace(".", " ") for x in _forms))

#: Every text that states a licence of these rules holds one of these words.
HINT = (
    r"(?i)licen[cs]|permission|warrant|redistribution|unencumbered|neighboring rights|cc0|free\W+software"
    r"|(?:released|distributed|published|available|provided)\W+under"
)

_WORKS = (
    "project|software|program|library|package|module|code|files?|works?|text|article|documents?|documentation|contents?|data|dataset"
    "|repository|book|page|images?|materials?|application|app|tool|website|site|plugin|extension|crate|gem"
)
#: What becomes of a lower-case sentence before it is looked up, one after the other; Python and Java read these alike.
REDUCTIONS = [
    (r"\]\([^)\s]*\)", " "),  # targets of links
    (r"(?<=[0-9])\+", " or later"),
    (r"[^a-z0-9]+", " "),
    (r"^ | $", ""),
    (r"^(?:spdx license identifier|licen[cs]e(?: is)?) (?=[a-z0-9])", "under "),
    (r"^use of this source code is governed by an? ", "under "),
    (r"^(?:.* )?dual(?:ly)? licen[cs]ed (?:under|as) ", "dual "),
    (
        rf"^(?:(?:this|these|the|all) (?:[a-z0-9]+ ){{0,2}}?(?:{_WORKS}) (?:is|are) )?(?:free software )?(?:made )?"
        r"(?:licen[cs]ed|released|distributed|published|available|provided)(?: and (?:licen[cs]ed|released|distributed))? under ",
        "under ",
    ),
    (r" (?:please )?(?:see|refer to|https?|that can be found in|which can be found in) .*$", ""),
    (r"\b(?:the|an?|terms(?: and conditions)? of|licen[cs]es?|version|v(?=[ 0-9])|international|unported)(?: |$|(?<=v)(?=[0-9]))", ""),
    (r"(?<=\bshare) (?=alike)|(?<=\bnon) (?=commercial)|(?<=\bno) (?=deriv)| $", ""),
    (r"\bnoderivs\b", "noderivatives"),
    (r"(?:(?<=^under )|(?<=^dual ))either (?:of )?| at your option$", ""),
    (r"(?:(?<=[0-9])|(?<=only)|(?<=later)) with [a-z0-9 ]*(?:exception|note)(?: [0-9 ]+)?\b", ""),  # exceptions only add rights
    # names of works and of their owners
    (r"^.* (?=is free software you can )", ""),
    (r"^.* (?=is distributed in hope that )", ""),
    (r"^neither name of .* (?=nor names? of )", ""),
    (r"^.*(?=as is and any express or implied )", ""),
    (r"(?<=following acknowledgement) .*$|(?<=following acknowledgment) .*$", ""),
    (r"(?<=^to extent possible under law ).* (?=waived all copyright )", ""),
    (r"(?<=waived all copyright and related or neighboring rights to ).*$", ""),
]


#: Between the licences of a list, and between the names of a choice.
BETWEEN = r" (?:and or|or|and) (?!later\b|any later\b|at your\b|newer\b)"
CHOICE = " / "


def _reduced(sentence: str) -> str:
    sentence = sentence.lower()
    for pattern, instead in REDUCTIONS:
        sentence = re.sub(pattern, instead, sentence)
    return sentence


def _openings(forms: Iterable[str]) -> str:
    """A line break before the first words of a known sentence, unless other sentences hold these words further in."""
    forms = list(forms)
    first = dict.fromkeys(" ".join(form.split()[:4]) for form in forms if len(form.split()) > 8)
    apart = [x for x in first if not any(f" {x} " in form for form in forms)]
    words = [x.replace(" ", "[^a-z0-9]+") for x in apart] + ["(?:licen[cs]ed|released|distributed)[^a-z0-9]+under[^a-z0-9]", "spdx-"]
    return rf"\n[^A-Za-z]*(?=(?i:{'|'.join(words)}))"


def _names(text: Column, border: str, known: Column) -> Column:
    """Names of the known sentences of a text in their order."""

    def reduced(sentence: Column) -> Column:
        sentence = F.lower(sentence)
        for pattern, instead in REDUCTIONS:
            sentence = F.regexp_replace(sentence, pattern, instead)
        return sentence

    def named(sentence: Column) -> Column:
        """Name of a sentence; of one that lists known licences all their names, joined as a choice or as a row."""
        each = F.transform(F.split(F.regexp_replace(sentence, "^(?:under|dual) ", ""), BETWEEN), lambda x: F.try_element_at(
            known, F.concat(F.lit("under "), F.regexp_replace(x, "^under ", ""))))
        choice = sentence.rlike(f"^dual |{BETWEEN.replace('and or|or|and', 'and or|or')}")
        listed = F.when(F.forall(each, lambda x: x.isNotNull()), F.when(choice, F.array_join(each, CHOICE)).otherwise(F.array_join(each, "|")))
        return F.coalesce(F.try_element_at(known, sentence), F.when(sentence.rlike(f"^(?:under|dual) .*{BETWEEN}"), listed))

    sentences = F.transform(F.transform(F.split(text, border), reduced), named)
    return F.flatten(F.transform(F.filter(sentences, lambda x: x.isNotNull()), lambda x: F.split(x, r"\|")))


def _apart(names: Column) -> Column:
    """All names, those of choices one by one."""
    return F.flatten(F.transform(names, lambda x: F.split(x, CHOICE)))


def _met(names: Column, rules: list[tuple[str, list[str], bool]]) -> Column:
    """Licences whose sentences follow each other among the names."""
    row = F.concat(F.lit("|"), F.array_join(names, "|"), F.lit("|"))
    found = F.array(*(F.when(F.contains(row, F.lit(f"|{'|'.join(rule)}|")), F.lit(licence)) for licence, rule, _ in rules))
    return F.filter(found, lambda x: x.isNotNull())


def find_licences(docs: DataFrame, text: str = "text", sentences: DataFrame | None = None, rules: DataFrame | None = None) -> DataFrame:
    """Add `licence_sentences` (names in text order), `licences` (in order of the rules) and `any_use`.

    Sentences may be wrapped over lines or stand on lines of their own; both readings are
    looked up.  Titles, copyright lines and comment marks around them don't matter.
    `any_use` is null without a licence and false if any licence restricts use, unless the text
    leaves the choice of another that doesn't ("MIT or GPL-2.0", "dual licensed under").  A null
    text counts as empty.  Columns that bear one of the new names are replaced.

    Small tables, read from a file for example, can add to the built-in ones: `sentences`
    with `name` and `sentence`, and `rules` with `place` (their order), `licence`,
    `sentences` (names) and `any_use`.
    """
    forms = [(form, name) for name, all_forms in SENTENCES.items() for form in all_forms]
    forms += [(" ".join(re.findall("[a-z0-9]+", r.sentence.lower())), r.name) for r in (sentences.select("name", "sentence").collect() if sentences else [])]
    added = sorted(rules.select("place", "licence", "sentences", "any_use").collect(), key=lambda r: r.place) if rules else []
    every_rule = RULES + [(r.licence, list(r.sentences), r.any_use) for r in added]
    known = F.create_map(*(F.lit(x) for pair in {_reduced(form): name for form, name in forms}.items() for x in pair))
    rows = docs.drop("licence_sentences", "licences", "any_use")
    hinted = F.col(text) if sentences else F.when(F.col(text).rlike(HINT), F.col(text))
    binding = [rule for rule in every_rule if not rule[2]]
    allowing = F.array(*(F.lit(names[0]) for _, names, any_use in every_rule if any_use and len(names) == 1))
    ends = r"(?<=[.!?]|[.!?][)\"'])(?<!\b[A-Za-z]\.)\s+"  # initials and "v. 2" end nothing
    paragraphs = rf"{ends}|\n[^A-Za-z0-9\n]*\n|{_openings(form for form, _ in forms)}"
    readings = F.array(_names(hinted, paragraphs, known), _names(hinted, rf"{ends}|\s*\n\s*", known))
    # a lambda's argument is computed once, however often the lambda uses it
    found = F.transform(
        F.array(F.coalesce(F.when(hinted.isNotNull(), readings), F.array().cast("array<array<string>>"))),
        lambda both: F.struct(
            F.array_sort(both, lambda a, b: F.size(b) - F.size(a)).alias("names"),
            F.array_distinct(F.flatten(F.transform(both, lambda names: _met(_apart(names), every_rule)))).alias("licences"),
            F.forall(F.flatten(both), lambda name: ~F.contains(name, F.lit(CHOICE)) | F.arrays_overlap(F.split(name, CHOICE), allowing)).alias("choices"),
            F.flatten(F.transform(both, lambda names: _met(F.filter(names, lambda x: ~F.contains(x, F.lit(CHOICE))), binding))).alias("bound"),
        ),
    )[0]
    every = F.col("licence_sentences.choices") & (F.size("licence_sentences.bound") == 0)
    return (
        rows.withColumn("licence_sentences", found)
        .withColumn("licences", F.col("licence_sentences.licences"))
        .withColumn("any_use", F.when(F.size("licences") > 0, every))
        .withColumn("licence_sentences", F.coalesce(_apart(F.get("licence_sentences.names", F.lit(0))), F.array().cast("array<string>")))
        .select(*rows.columns, "licence_sentences", "licences", "any_use")
    )
