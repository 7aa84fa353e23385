"""Corpus jobs over a folder of tables: each applies one operator to the whole `documents` or `embeddings` table.

Jobs that tokenise take the folder of tokeniser files, by default the one that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.llm import (
    fingerprints,
    id_files,
    licences,
    near_duplicates,
    packing,
    phrases,
    secrets,
    shared_prefix,
    token_counts,
    toxicity,
    vector_links,
    warc,
    whitening,
)
from capacity_planner.sources.tables import read_table, scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokeniser file in the folder given, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4,096 tokens."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def document_piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether decoding them gives the text back."""
    return shared_prefix.round_trip(_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents' pieces in training sequences of 4,096 tokens."""
    return packing.pack(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def document_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as binary files and describe each document as read back from them."""
    path = scratch_path(spark, "id-files")
    id_files.write_id_files(_documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return id_files.read_id_files(spark, path)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), percent=80, width=4)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least 0.98."""
    return vector_links.vector_links(read_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; a document stands for a repository, and its source for the owner."""
    return secrets.secret_report(_documents(spark, tables_dir), repository="doc_id", owner="source")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document states, and whether they allow any use."""
    docs = _documents(spark, tables_dir)
    return licences.find_licences(docs).select("doc_id", "licence_sentences", "licences", "any_use")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness."""
    return fingerprints.compare_with_next(_documents(spark, tables_dir))


def held_out(key: str = "doc_id") -> Column:
    """The third of documents whose labels are only for evaluation."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Fitted:
    """Fit toxicity on the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.fit(_documents(spark, tables_dir), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four components of every embedding, whitened over the distinct embeddings."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), most=4)


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that go together best."""
    return phrases.collocations(_documents(spark, tables_dir), least=30, top=2000)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages as WARC archives and describe each record as read back from them."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"), scratch_path(spark, "warc"))
