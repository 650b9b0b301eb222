"""Word and n-gram counts over tips, written as key-sorted `gram<TAB>n` text.

The counted tips are those passing the integer guard on ``likes`` (a null ``likes`` row is
skipped), every row counts, exact repeats included. Each job overwrites its output folder and
returns the counts read back from what it wrote, so the returned table is the written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators import counting
from murmur.session import fresh_dir
from murmur.sources.files import kv_text_scan, kv_text_sink
from murmur.sources.tables import read_table


def counted_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip texts of rows that pass the integer guard (``likes`` not null)."""
    return read_table(spark, data_dir, "tips").where(F.col("likes").isNotNull()).select("text")


def _write_counts(spark: SparkSession, counts: DataFrame, output: str | None, name: str) -> DataFrame:
    path = output or fresh_dir(spark, name)
    kv_text_sink(counts, path, keys=["gram"], values=["n"])
    back = kv_text_scan(spark, path)
    return back.select(F.col("key").alias("gram"), F.col("value").cast("bigint").alias("n"))


def unigram_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of every strict word in all counted tips."""
    counts = counting.unigram_counts(counted_tips(spark, data_dir))
    return _write_counts(spark, counts, output, "unigram_counts")


def bigram_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of every ordered pair of adjacent strict words in all counted tips."""
    counts = counting.bigram_counts(counted_tips(spark, data_dir))
    return _write_counts(spark, counts, output, "bigram_counts")


def trigram_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of every ordered triple of adjacent strict words in all counted tips."""
    counts = counting.trigram_counts(counted_tips(spark, data_dir))
    return _write_counts(spark, counts, output, "trigram_counts")


def loose_unigram_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of every loose word (accented words kept) in all counted tips."""
    counts = counting.loose_unigram_counts(counted_tips(spark, data_dir))
    return _write_counts(spark, counts, output, "loose_unigram_counts")


def tip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(tip_id, tokens)``: the strict word list of every distinct tip, for later jobs.

    Rows equal in ``tip_id`` are copies, so one row per id is kept; no likes guard here.
    """
    tips = read_table(spark, data_dir, "tips").select("tip_id", "text").dropDuplicates(["tip_id"])
    return tips.select("tip_id", tx.ascii_tokens(F.col("text")).alias("tokens"))


# Reference SQL (DuckDB) for the counts above, over a view ``tips``. RE2 character classes
# stand in for the Java ones: [[:punct:]] is ASCII punctuation; the split class is Python's
# whitespace set.
_DUCK_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_DUCK_STRICT_WORDS = (
    "list_filter(regexp_split_to_array(lower(regexp_replace(replace(text, '.', ' '), "
    "'[[:punct:]¢]', '', 'g')), '" + _DUCK_WS + "'), "
    "lambda x: regexp_full_match(x, '[0-9]*[a-z][a-z0-9]*'))"
)


def _duck_gram_sql(n: int) -> str:
    return (
        f"WITH t AS (SELECT {_DUCK_STRICT_WORDS} AS w FROM tips WHERE likes IS NOT NULL) "
        f"SELECT gram, count(*)::BIGINT AS n FROM ("
        f"SELECT unnest(list_transform(range(1, len(w) - {n} + 2), "
        f"lambda i: array_to_string(w[i:i + {n - 1}], ' '))) AS gram FROM t) GROUP BY gram"
    )


UNIGRAM_COUNTS_SQL = _duck_gram_sql(1)
BIGRAM_COUNTS_SQL = _duck_gram_sql(2)
TRIGRAM_COUNTS_SQL = _duck_gram_sql(3)
