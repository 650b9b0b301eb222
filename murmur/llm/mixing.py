"""Mixing sources to target weights by pivotal dependent rounding.

Every document should be taken ``target / size`` of its source times on average. The whole part of
that number is certain; the rest is a probability. Pairs of documents with an open probability
exchange it at random, measured in words, until one of the two is settled at 0 or 1 copies. Long
documents go first, so the one that stays open at the end is likely short. The
expected copies of each document stay what they were, and the words a source gives stay exactly at
its target, up to the last open document.

Documents are settled in groups of bounded size; each group passes at most one open document on,
and these meet in the next level of a reduction tree until one is left per source. A source that
holds a third of all rows therefore spreads over many groups. The random numbers depend on the
documents' ids and the seed alone, so reruns agree.

Defined cases: a null or wordless text has size 0 and is never taken; a null source is a source of
its own, ordered last; repeated rows are documents of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def uniform(key: str, seed: int) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``seed`` alone."""
    return F.xxhash64(F.lit(f"draw {seed}"), key).bitwiseAND(F.lit(2**52 - 1)) / 2.0**52


def share_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Split the sum of ``sizes`` by ``weights``; no key gets over ``most`` times its size.

    What a capped key can't take is shared among the others by weight, until none is above.
    """
    targets, open_keys, left = dict.fromkeys(sizes, 0.0), {k for k in sizes if sizes[k]}, float(sum(sizes.values()))
    while open_keys:
        unit = left / sum(weights[k] for k in open_keys)
        over = {k for k in open_keys if weights[k] * unit > most * sizes[k]}
        for k in over or open_keys:
            targets[k] = most * sizes[k] if over else weights[k] * unit
            left -= targets[k]
        open_keys = open_keys - over if over else set()
    return targets


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size, target, docs)``; ``weights`` repeat over the sources by code point, null last.

    One row per source comes to the driver, as the caps of all sources depend on each other.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    ordered = sorted(rows, key=lambda r: (r["source"] is None, r["source"]))
    sizes = {i: r["size"] for i, r in enumerate(ordered)}
    targets = share_targets(sizes, {i: weights[i % len(weights)] for i in sizes}, most)
    return sized.sparkSession.createDataFrame(
        [(r["source"], r["size"], targets[i], r["docs"]) for i, r in enumerate(ordered)],
        "source string, source_size long, target double, docs long")


def settle(open_part: np.ndarray, words: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Pivotal rounding of one group: 0/1 copies per row, and the row still open (-1: none).

    ``open_part`` holds probabilities in [0, 1]; the sum of ``open_part * words`` is kept.
    """
    part, held = open_part.tolist(), -1
    for i, (size, draw) in enumerate(zip(words.tolist(), draws.tolist(), strict=True)):
        if not 0 < part[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        j, other = held, float(words[held])
        up = min((1 - part[i]) * size, part[j] * other)      # words that i can take from j
        down = min(part[i] * size, (1 - part[j]) * other)    # words that i can give to j
        moved = up if draw < down / (up + down) else -down
        full_i = moved == (1 - part[i]) * size or moved == -part[i] * size
        part[i], part[j] = part[i] + moved / size, part[j] - moved / other
        if full_i:
            part[i] = float(round(part[i]))
            held = j if 1e-12 < part[j] < 1 - 1e-12 else -1
        else:
            part[j] = float(round(part[j]))
            held = i if 1e-12 < part[i] < 1 - 1e-12 else -1
    return np.round(np.array(part)), held


def _settle_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["words", "id_hash"], ascending=False, kind="stable").reset_index(drop=True)
    copies, held = settle(rows["part"].to_numpy(), rows["words"].to_numpy(), rows["draw"].to_numpy())
    rows["open"] = False
    if held >= 0:
        # The group's sum is kept, so what the others don't carry is the open row's.
        total = float((rows["part"] * rows["words"]).sum())
        copies[held] = 0
        rest = (total - float((copies * rows["words"]).sum())) / float(rows["words"][held])
        rows.loc[held, "open"] = True
        copies[held] = min(max(rest, 0.0), 1.0)
    rows["part"] = copies
    return rows


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17, group_rows: int = 1000) -> DataFrame:
    """One row per document: ``id_col, size, source_size, target, taken, copies``.

    ``size`` counts words; ``taken`` is ``copies * size``.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "mix")
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                 word_count(F.col(text_col)).alias("size"))
     .write.parquet(f"{path}/sized"))
    sized = spark.read.parquet(f"{path}/sized")
    sources = source_targets(sized, weights, most)

    rate = F.col("target") / F.col("source_size")
    placed = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    level = placed.where("size > 0").select(
        "id", sized["source"], F.col("size").alias("words"), "source_size", "target",
        F.least(F.floor(rate), F.lit(int(most))).cast("bigint").alias("whole"),
        (rate - F.floor(rate)).alias("part"),
        F.xxhash64("id", F.lit(seed)).alias("id_hash"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.col("docs") / group_rows)).alias("group"),
        uniform("id", seed).alias("draw"))
    groups = -(-(sources.agg(F.max("docs")).first()[0] or 1) // group_rows)  # of the largest source
    schema = "id {}, source string, words long, source_size long, target double, whole long, part double, " \
             "id_hash long, group long, draw double, open boolean".format(dict(sized.dtypes)["id"])

    settled, depth = [], 0
    while True:
        level.groupBy("source", "group").applyInPandas(_settle_group, schema).write.parquet(f"{path}/level{depth}")
        done = spark.read.parquet(f"{path}/level{depth}")
        if groups == 1:
            # One open document per source is left; its own probability decides.
            last = F.when(F.col("open"), (F.col("draw") < F.col("part")).cast("double")).otherwise(F.col("part"))
            settled.append(done.withColumn("part", last))
            break
        settled.append(done.where("not open"))
        groups = -(-groups // group_rows)
        level = done.where("open").drop("open").withColumn("group", F.floor(F.col("group") / group_rows)) \
            .withColumn("draw", uniform("id_hash", depth))
        depth += 1
    rounded = settled[0]
    for part in settled[1:]:
        rounded = rounded.unionByName(part)
    copies = (F.col("whole") + F.round("part")).cast("bigint")
    taken = rounded.select(F.col("id").alias(id_col), F.col("words").alias("size"), "source_size", "target",
                           (copies * F.col("words")).alias("taken"), copies.alias("copies"))
    wordless = placed.where("size = 0").select(F.col("id").alias(id_col), "size", "source_size", "target",
                                               F.lit(0).cast("bigint").alias("taken"),
                                               F.lit(0).cast("bigint").alias("copies"))
    return taken.unionByName(wordless)


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, columns unchanged."""
    keyed = docs.withColumn("_mix_key", F.xxhash64(id_col, text_col, source_col))
    copies = (mix_sources(keyed, weights, most, "_mix_key", text_col, source_col)
              .groupBy("_mix_key").agg(F.sum("copies").alias("_copies")).where("_copies > 0"))
    repeats = Window.partitionBy("_mix_key").orderBy(F.lit(1))  # equal rows share their copies
    taken = keyed.join(copies, "_mix_key").withColumn("_nth", F.row_number().over(repeats)).where("_nth = 1")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
