"""How the weighted terms of a group change from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.operators.ranking import top_k_per_group
from murmur.operators.tfidf import RANK_DECIMALS


def monthly_shift(vectors: DataFrame, months: DataFrame, group: str, k: int = 10) -> DataFrame:
    """``(group, month, similarity, rising)`` for each row of ``months``.

    ``vectors`` holds the ``(group, month, term, weight)`` of unit vectors, ``months`` each group's
    ``(group, month)`` once; a month without weights is a vector at zero. ``similarity`` is the dot
    product with the calendar month before and ``rising`` the up to ``k`` terms that gained most
    weight since, ties by term. Where the group has no such month, they are null and empty.

    A term's weights are read in order of months, so that each finds its predecessor next to it and no
    month is joined with another. Terms that vanished since can neither add to the product nor rise.
    """
    key = [group, "month"]
    following = F.add_months("month", 1)
    compared = months.select(group, following.alias("month")).join(months, key, "left_semi")
    in_order = Window.partitionBy(group, "term").orderBy("month")
    is_next = F.lag(following).over(in_order) == F.col("month")
    terms = vectors.withColumn("before", F.when(is_next, F.lag("weight").over(in_order)).otherwise(0.0))
    similar = terms.groupBy(*key).agg(F.sum(F.col("weight") * F.col("before")).alias("similarity"))
    gains = terms.withColumn("gain", F.round(F.col("weight") - F.col("before"), RANK_DECIMALS)).where("gain > 0")
    rising = (top_k_per_group(gains, key, [F.desc("gain"), F.asc("term")], k)
              .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("rising")))
    with_past = (compared.join(similar, key, "left").join(rising, key, "left")
                 .select(*key, F.coalesce("similarity", F.lit(0.0)).alias("similarity"), "rising"))
    return (months.join(with_past, key, "left")
            .select(*key, "similarity", F.coalesce("rising", F.array().cast("array<string>")).alias("rising")))
