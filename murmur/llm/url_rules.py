"""URL rules by a sort-merge range join over reversed hosts.

A rule ``(host, path)`` fits its host and all subdomains where the URL's path starts with the
rule's path. Written as ``com.example/`` + path, a rule covers exactly one interval of the sorted
keys, and intervals are nested or disjoint. A URL has one key per level of its host
(``com``, ``com.example``, ``com.example.www``). One sweep over the sorted keys and interval ends
tells each key which rule is innermost there: an interval's start pushes its rule, its end uncovers
the rule that encloses it. The longest rule over the levels decides.

The sweep runs in slices of the global sort order. Each slice starts with what was on top at the
end of the slices before it, so no task sees more than its own slice, and a host that holds a third
of all URLs is spread over many slices.

Defined cases: a URL that is null or has no ``://`` has an empty host and path and fits no rule;
URLs that no rule fits get ``default``; of rules with the same host and path, ``block`` counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.session import fresh_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(verdict, host, path)`` rows from a short list in code."""
    rows = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
                     for v, h, p in rules])
    return spark.range(1).select(F.explode(rows).alias("r")).select("r.*")


def _reversed_host(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def interval_ends(rules: DataFrame) -> DataFrame:
    """``(key, top)``: where the innermost rule changes, and the rule in force from there on."""
    keyed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat(F.array_join(_reversed_host(F.col("host")), "."), F.lit("/"), "path").alias("rule_key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"),
                 "verdict").alias("rule"))
    shorter = keyed.select("rule_key", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("rule_key")), lambda n: F.substring("rule_key", F.lit(1), n))).alias("part"))
    outer = (shorter.where("part != rule_key")
             .join(keyed.select(F.col("rule_key").alias("part"), F.col("rule").alias("outer")), "part")
             .groupBy("rule_key").agg(F.max("outer").alias("outer")))
    # 0xFF is in no UTF-8 text, so the end sorts behind every key that starts with the rule's.
    start = F.encode("rule_key", "UTF-8")
    return keyed.join(outer, "rule_key", "left").select(F.explode(F.array(
        F.struct(start.alias("key"), F.struct(F.col("rule").alias("rule")).alias("top")),
        F.struct(F.concat(start, F.unhex(F.lit("FF"))).alias("key"), F.struct(F.col("outer").alias("rule")).alias("top")),
    )).alias("end")).select("end.*")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", slice_rows: int = 10_000) -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict``."""
    spark = pages.sparkSession
    url = F.col(url_col)
    named = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                         F.monotonically_increasing_id().alias("row"))
    labels = _reversed_host(F.col("host"))
    levels = named.select("*", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))).alias("level"))
    keys = levels.select(F.encode(F.concat("level", F.lit("/"), "path"), "UTF-8").alias("key"),
                         "row", "id", "host", "path")
    events = keys.unionByName(interval_ends(rules), allowMissingColumns=True)

    order = [F.col("key").asc(), F.col("row").asc_nulls_first()]  # an end goes before the keys equal to it
    sorted_path = fresh_dir(spark, "url-sweep")
    (events.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id())
     .withColumn("slice", F.floor(F.col("at") / slice_rows)).drop("key").write.parquet(sorted_path))
    swept = spark.read.parquet(sorted_path)

    so_far = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (swept.groupBy("slice").agg(F.max_by("top", F.when(F.col("top").isNotNull(), F.col("at"))).alias("top"))
              .select("slice", F.last("top", ignorenulls=True).over(so_far).alias("before")))
    within = Window.partitionBy("slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = (swept.withColumn("top", F.last("top", ignorenulls=True).over(within)).where("row is not null")
             .join(before, "slice").select("row", "id", "host", "path", F.coalesce("top", "before").alias("top")))
    best = found.groupBy("row", "id", "host", "path").agg(F.max("top.rule").alias("best"))
    return best.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
