"""Secrets in texts, judged by who else in the corpus holds them.

A credential copied from a manual turns up with many owners or in many repositories; one
that a single owner holds in a few places looks live.  Spans are found with regular
expressions, hashed, and their hashes are counted over distinct owners and repositories.
Every span is reported, as a real secret may have been quoted elsewhere; how it looks is
only a flag.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.sources.tables import materialize

#: Kinds in their order: pattern, group whose text is the secret, characters it has at least.
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Further kinds: service tokens, signed web tokens, private keys, values whose name follows another one ("secret: token = ...").
OPAQUE_KINDS = {
    "service": (r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{20,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})", 0, 20),
    "signed": (r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 20),
    "key": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}", 0, 40),
    "named": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?i:token)(?=["'\x20:])["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
}
KINDS = BASE_KINDS | OPAQUE_KINDS
NAMES = list(KINDS)
#: What any text with a secret holds.
HINTS = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|gh[pousr]_|glpat-|xox[abprs]-|k_live_|AIza|eyJ|-----BEGIN"


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind with the characters between each and the one before."""
    pattern, group, _ = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), secret.alias("secret"))
    found = F.filter(parts, lambda x: x["whole"].isNotNull())
    return F.transform(
        found,
        lambda x, i: F.struct(
            F.lit(NAMES.index(kind)).alias("kind"), i.alias("nth"), F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["whole"]).alias("size"), F.char_length(x["secret"]).alias("chars"), F.sha2(x["secret"], 256).alias("secret"),
        ),
    )


def _candidates(text: Column) -> Column:
    none = F.lit(None).cast("array<struct<kind:int,nth:int,gap:int,size:int,chars:int,secret:string>>")
    each = [F.when(text.rlike(KINDS[kind][0]), _matches(text, kind)).otherwise(F.array()) for kind in NAMES]
    return F.when(text.rlike(HINTS), F.concat(*each)).otherwise(none)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end in their order, comma-joined."""
    kinds = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame, repository: str, owner: str, text: str = "text", max_owners: int = 1, max_repositories: int = 10
) -> DataFrame:
    """Add `found` to every row: spans sorted by start, then kind, each with the owners and repositories that hold its secret.

    A span has `start`, `kind` (its place in NAMES), `end` (exclusive, in code points),
    `owners`, `repositories` and `live`: whether at most `max_owners` owners hold the secret,
    in at most `max_repositories` repositories.
    Null owners or repositories count as one of their own.  A null text counts as empty.
    Repeated rows each keep their spans.  The text and columns named `row` or `found` are dropped.
    """
    kept = [F.col(c) for c in docs.columns if c not in (text, "row", "found")]
    columns = [F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("own")]
    who = [F.col(owner).alias("owner"), F.col(repository).alias("repository")]
    rows = materialize(docs.select(*columns, *who, _candidates(F.coalesce(text, F.lit(""))).alias("hits")), "secrets")
    hits = rows.where(F.size("hits") > 0).select("row", "owner", "repository", F.explode("hits").alias("hit"))
    hits = hits.select("row", "owner", "repository", "hit.*")
    in_text = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(in_text)
    least = F.element_at(F.array(*(F.lit(k[2]) for k in KINDS.values())), F.col("kind") + 1)
    spans = hits.withColumn("end", end).where(F.col("chars") >= least).withColumn("start", F.col("end") - F.col("size"))
    held = spans.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("n"))
    held = held.groupBy("secret", "owner").agg(F.count("n").alias("n"))
    held = held.groupBy("secret").agg(F.count("n").alias("owners"), F.sum("n").alias("repositories"))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = spans.join(held, "secret").withColumn("live", live)
    span = F.struct("start", "kind", "end", "owners", "repositories", "live")
    found = judged.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("found"))
    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,owners:bigint,repositories:bigint,live:boolean>>")
    return rows.select("row", "own").join(found, "row", "left").select("own.*", F.coalesce("found", nothing).alias("found"))


def _count(test: Callable[[Column], Column]) -> Column:
    # one parameter only: Spark fills a second one with the place in the array
    return F.size(F.filter("found", lambda span: test(span))).cast("long")


def secret_report(docs: DataFrame, repository: str, owner: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: numbers of spans by kind, a digest of the well-defined ones, all spans, and how many look live or copied."""
    found = find_secrets(docs, repository, owner, text)
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        key,
        *(_count(lambda s, i=i: s["kind"] == i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        _count(lambda s: s["live"]).alias("n_live"),
        _count(lambda s: ~s["live"]).alias("n_copied"),
    )


def redacted(text: Column, mask: str = "[secret]") -> Column:
    """A text with a mask in place of every secret of any kind; null stays null and other text is left as it is."""
    whole = clean = text
    for pattern, group, least in KINDS.values():
        if group:
            secret = pattern.rsplit("+", 1)[0] + f"{{{least},}})"
            clean = F.regexp_replace(clean, F.lit(secret), F.lit(f"$1{mask}"))
        else:
            sized = pattern.replace("[A-Z0-9]+", f"[A-Z0-9]{{{least - 4},}}")
            clean = F.regexp_replace(clean, F.lit(sized), F.lit(mask))
    return F.when(whole.rlike(HINTS), clean).otherwise(whole)
