"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the documents
that go on, with the columns of the documents table; the last returns the packed pieces. ``run``
applies them to the documents of a data folder and writes every stage's result before the next
one reads it, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import exact_dedup, language, mixing, packing, shingle_join
from murmur.llm.jobs import word_tokenizer
from murmur.operators.joins import broadcast_if_small
from murmur.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labelled documents.

    Without labelled documents there is no language to compare with, and all that have letters stay.
    """
    model = language.fit_centroids(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model)
    return found.where("NOT rejected").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    # Different texts can share an id, so a row's key is its id and its text's hash. Keys sort like the ids, null last.
    ordered_id = F.lpad(F.hex(F.col("doc_id").bitwiseXOR(F.lit(-2**63))), 16, "0")
    keyed = docs.withColumn("_row", F.concat(F.coalesce(ordered_id, F.lit("null")), F.hex(F.xxhash64("text"))))
    classes = shingle_join.near_duplicate_texts(keyed, "_row")
    dropped = classes.where("_row != component_id").select("_row").distinct()
    return keyed.join(broadcast_if_small(dropped), "_row", "left_anti").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents less or more than once, so that sources have their target weights."""
    return mixing.take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    path = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
