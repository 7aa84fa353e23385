"""Prepare a corpus for training: drop toxic documents and near copies, mask secrets, pack the rest.

Every stage takes (spark, docs, tables_dir) and returns a table; `run` writes each as
Parquet into the shared folder and hands the written table to the next stage.  All stages
but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.llm import jobs, near_duplicates, packing, secrets, toxicity
from capacity_planner.sources.tables import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.7."""
    clashing = {c: f"own {c}" for c in docs.columns if c.lower() in ("score", "predicted")}
    scored = toxicity.score(docs.withColumnsRenamed(clashing), jobs.toxicity_model(spark, tables_dir))
    return scored.where("predicted = 0").drop("score", "predicted").withColumnsRenamed({v: k for k, v in clashing.items()})


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 0.8 or more."""
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates.near_duplicates(numbered.select("__row", "doc_id", "text"), row="__row")
    extra = found.where(~F.col("kept")).select("__row").hint("merge")
    return numbered.join(extra, "__row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with masks in place of the secrets found in them and their lengths set anew."""
    whole = docs.select("text", "doc_id", "source", F.struct(*docs.columns).alias("doc"))
    found = secrets.find_secrets(whole, repository="doc_id", owner="source")
    text = F.col("doc.text")
    found = found.withColumn("masked", F.when(F.size("found") > 0, secrets.redacted(text)).otherwise(text))
    length = F.when(F.col("masked") != text, F.char_length("masked")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("masked"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return found.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 4,096 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("mask_secrets", mask_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
