"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import (archive, context_mixing, exact_dedup, language, mixing, packing, repeats, secrets, shingle_join,
                        url_rules, vector_dedup)
from murmur.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and report each record."""
    path = fresh_dir(spark, "warc")
    archive.write_archive(_table(spark, data_dir, "pages"), path, "page_id", "url", "html")
    return archive.read_archive(spark, path).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("copies")


URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL rule that decides on each page, and its verdict."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", language.held_out(F.col("doc_id"), 5).alias("held_out"))
    model = language.fit_centroids(docs.where("not held_out"))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level tokenizer's JSON from ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), word_tokenizer())


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 85 per cent or more."""
    return shingle_join.near_duplicate_texts(_table(spark, data_dir, "documents"), size=4, percent=85)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document is predicted by a model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", language.held_out(F.col("doc_id"), 10).alias("held_out"))
    return context_mixing.score_texts(docs)


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    def text(kinds: list[str]):
        chosen = F.filter("spans", lambda s: s["kind"].isin(kinds))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = ["assign", "access", "hex"]
    return secrets.scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, base), F.sha2(text(base), 256).alias("base_sha256"), text([*base, "guess"]).alias("spans"),
        count("guess"))
