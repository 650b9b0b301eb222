"""Clusters of sparse vectors in which no vector is nearer to another cluster's mean than to its own.

Lloyd's algorithm on long tables ``(row, term, weight)``. The first centres are rows that lie far apart,
so equal vectors start together and there are never more clusters than different vectors. The turns
end only when no row would move. The driver sees one number per cluster and turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.joins import broadcast_if_small
from murmur.session import fresh_dir

NEARER = 5e-7  # a row moves only to a centre that is nearer by more than this


def _distances(rows: DataFrame, vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """``(row..., centre, distance)`` of every row to every centre ``(centre, term, mean)``."""
    squares = {r["centre"]: r["square"] for r in centres.groupBy("centre").agg(
        F.sum(F.col("mean") * F.col("mean")).alias("square")).collect()}
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("centre"), F.lit(s).alias("square")) for c, s in sorted(squares.items())]))
    # A centre at zero has no terms but still a row, of the null term.
    products = (vectors.join(broadcast_if_small(centres), "term").groupBy("row", "centre")
                .agg(F.sum(F.col("weight") * F.col("mean")).alias("product")))
    gap = F.col("length2") + F.col("square") - 2 * F.coalesce("product", F.lit(0.0))
    return (rows.select("*", each.alias("c")).select(*rows.columns, "c.*").join(products, ["row", "centre"], "left")
            .select(*rows.columns, "centre", F.sqrt(F.greatest(gap, F.lit(0.0))).alias("distance")))


def cluster(vectors: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``(row, cluster)`` for each ``row`` of ``rows``, given the non-zero ``(row, term, weight)`` of ``vectors``.

    Rows without weights are vectors at zero. There are ``k`` clusters numbered from 0, or as many as
    there are different vectors.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "clusters")
    vectors.select("row", "term", "weight").write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    lengths = vectors.groupBy("row").agg(F.sum(F.col("weight") * F.col("weight")).alias("length2"))
    steps = 0

    def stored(state: DataFrame) -> DataFrame:
        nonlocal steps
        steps += 1
        state.write.parquet(f"{path}/{steps}")
        return spark.read.parquet(f"{path}/{steps}")

    def centre_at(row: str, number: int) -> DataFrame:
        own = vectors.where(F.col("row") == row).select("term", F.col("weight").alias("mean"))
        return _with_zero(own.select(F.lit(number).alias("centre"), "term", "mean"), [number])

    def _with_zero(centres: DataFrame, numbers: list[int]) -> DataFrame:
        zero = spark.range(1).select(F.explode(F.array(*map(F.lit, numbers))).alias("centre"),
                                     F.lit(None).cast("string").alias("term"), F.lit(0.0).alias("mean"))
        return centres.unionByName(zero)

    def farthest(state: DataFrame):
        return state.orderBy(F.desc("distance"), F.asc("row")).select("row", "distance").first()

    state = stored(rows.select("row").join(lengths, "row", "left").select(
        "row", F.coalesce("length2", F.lit(0.0)).alias("length2"), F.lit(0).alias("cluster"), F.lit(float("inf")).alias("distance")))
    seeds = 0
    while seeds < k and (far := farthest(state)) and far["distance"] > NEARER:
        new = _distances(state.withColumnRenamed("distance", "old"), vectors, centre_at(far["row"], seeds))
        nearer = F.col("distance") < F.col("old") - NEARER
        state = stored(new.select("row", "length2", F.when(nearer, F.col("centre")).otherwise(F.col("cluster")).alias("cluster"),
                                  F.when(nearer, F.col("distance")).otherwise(F.col("old")).alias("distance")))
        seeds += 1

    while seeds > 1:
        sizes = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
        present = sorted(r["cluster"] for r in sizes.select("cluster").collect())
        means = (vectors.join(state.select("row", "cluster"), "row").groupBy("cluster", "term").agg(F.sum("weight").alias("sum"))
                 .join(F.broadcast(sizes), "cluster")
                 .select(F.col("cluster").alias("centre"), "term", (F.col("sum") / F.col("size")).alias("mean")))
        options = _distances(state.drop("distance"), vectors, stored(_with_zero(means, present)))
        best = stored(options.groupBy("row", "length2", "cluster").agg(
            F.max(F.when(F.col("centre") == F.col("cluster"), F.col("distance"))).alias("distance"),
            F.min(F.struct("distance", "centre")).alias("best")))
        missing = sorted(set(range(seeds)) - set(present))
        if missing:  # a cluster that lost all its rows starts again from the row that fits worst
            far = farthest(best)
            moves = (F.col("row") == far["row"]) & (F.col("distance") > NEARER)
            target = F.lit(missing[0])
        else:
            moves = F.col("best.distance") < F.col("distance") - NEARER
            target = F.col("best.centre")
        if best.where(moves).isEmpty():
            break
        state = best.select("row", "length2", F.when(moves, target).otherwise(F.col("cluster")).alias("cluster"), "distance")
    return state.select("row", "cluster")
