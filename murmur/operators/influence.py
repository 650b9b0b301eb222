"""Link-based ranking: a node has influence when influential nodes link to it.

A node passes on ``damping`` of its influence, in equal parts to the nodes it links to. Nodes without
links of their own share theirs out among all nodes, as all nodes do with the rest. Each turn joins
the scores, one small row per node, to the stored links and sums what arrives per node, so a node that
very many link to is summed up in part before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.ranking import global_rank
from murmur.session import fresh_dir


def _passed_on(links: DataFrame, scores: DataFrame) -> DataFrame:
    """``(number, share, own)``: what each node gives its targets, and a row of its own, negative if it has none."""
    targets = F.size("targets")
    own = F.struct("number", F.lit(0.0).alias("share"),
                   F.when(targets == 0, -F.col("influence")).otherwise(F.col("influence")).alias("own"))
    given = F.transform("targets", lambda target: F.struct(
        target.alias("number"), (F.col("influence") / targets).alias("share"), F.lit(0.0).alias("own")))
    return links.join(scores, "number").select(F.explode(F.concat(F.array(own), given)).alias("part")).select("part.*")


def influence(links: DataFrame, damping: float = 0.85, precision: float = 0.0005) -> DataFrame:
    """``(node, influence)`` from distinct ``(source, target)`` links; influence sums to 1.

    Every value is within ``precision`` of the exact one, as a share of it: every node has at least
    ``(1 - damping) / nodes``, and the turns end when none changed by more than ``precision`` times that.
    Nodes are numbered first, so that no turn shuffles their names.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "influence")
    links.select("source", "target").write.parquet(f"{path}/named")
    links = spark.read.parquet(f"{path}/named")
    ends = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    (global_rank(ends, [F.asc("node")]).select("node", F.col("rank").cast("int").alias("number"))
     .write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")
    lists = (links.join(nodes.select(F.col("node").alias("target"), F.col("number").alias("to")), "target")
             .join(nodes.withColumnRenamed("node", "source"), "source")
             .groupBy("number").agg(F.collect_list("to").alias("targets")))
    (nodes.select("number").join(lists, "number", "left")
     .select("number", F.coalesce("targets", F.array().cast("array<int>")).alias("targets")).write.parquet(f"{path}/links"))
    lists = spark.read.parquet(f"{path}/links")

    first = lists.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("targets") == 0).alias("ends")).first()
    if not first["n"]:
        return nodes.select("node", F.lit(0.0).alias("influence"))
    floor = (1 - damping) / first["n"]
    scores, at_ends, turn = lists.select("number", F.lit(1 / first["n"]).alias("influence")), first["ends"] / first["n"], 0
    while True:
        (_passed_on(lists, scores).groupBy("number")
         .agg((F.sum("share") * damping + floor + damping * at_ends / first["n"]).alias("influence"),
              F.sum("own").alias("own")).write.parquet(f"{path}/{turn}"))
        scores = spark.read.parquet(f"{path}/{turn}")
        state = scores.agg(F.max(F.abs(F.col("influence") - F.abs("own"))).alias("change"),
                           F.sum(F.when(F.col("own") < 0, F.col("influence")).otherwise(0.0)).alias("ends")).first()
        scores, at_ends, turn = scores.select("number", "influence"), state["ends"], turn + 1
        if state["change"] <= precision * floor:
            return nodes.join(scores, "number").select("node", "influence")
