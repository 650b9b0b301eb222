"""Near-duplicate texts by a blocked sparse product of the document-by-shingle incidence.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold, decided on
the exact counts. The product of the incidence with its transpose counts the shingles that two
texts share, but most of it is never needed:

* Texts with the same shingle set are one row of the incidence.
* Sets are ordered with frequent shingles last. Two sets that are similar enough must share one of
  the first ``n - ceil(threshold * n) + 1`` shingles of each, so only those columns are multiplied.
* Groups of texts that share too few of these columns for any two of their texts are discarded first.
* Every set has an outline of 1024 bits. Bits that only one of two outlines has bound the overlap of
  their sets from above; pairs whose bound is below what their sizes require are discarded, and only
  the sets of the others are brought together and intersected.
* Long columns are first compared with one text each, the most typical. Texts near the same typical text
  are one family. Those that link with it need no links among themselves. The others are described by
  the shingles in which they differ from it, and meet only relatives that share rare differences. A
  family of thousands of near copies costs one comparison per copy instead of one per pair.

Defined cases: a text without words, or a null one, has no shingles and links with nothing; a text
shorter than a shingle is one shingle; repeated rows link as any equal texts; rows without an id
link with nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.words import WordHashes, shingle_set
from murmur.operators.graph import component_labels
from murmur.operators.joins import broadcast_if_small
from murmur.session import fresh_dir


def set_digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def set_outline(shingles: np.ndarray) -> np.ndarray:
    """1024 bits as 16 numbers; a bit is set if a shingle falls on it."""
    bits = np.zeros(1024, bool)
    bits[(shingles % np.uint64(1024)).astype(int)] = True
    return np.packbits(bits).view(np.int64)


def _batches(docs: DataFrame, make, schema: str, most: int = 500) -> DataFrame:
    """Apply ``make(ids, texts)`` to the hashed words of up to ``most`` texts at a time, which bounds a task's memory."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes(150_000)
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.iloc[start:start + most]
                yield make(part["id"], (hashes.of(text) for text in part["text"]))
    return docs.mapInPandas(run, schema)


def frequent_shingles(docs: DataFrame, size: int, often: int = 2500, least: int = 16, most: int = 1_000_000) -> np.ndarray:
    """Shingles that many texts hold, sorted; at most ``most``, the most frequent ones.

    A batch reports those that two of its texts hold, or one in ``often``.
    They only decide the order within sets. An incomplete list costs time, never a link.
    """
    def count(ids: pd.Series, texts) -> pd.DataFrame:
        need = max(2, -(-len(ids) // often))
        seen, joined = set(), array("Q")
        for words in texts:
            found = shingle_set(words, size)
            digest = set_digest(found)
            if digest not in seen:
                seen.add(digest)
                joined.frombytes(found.tobytes())
        every = np.frombuffer(joined, np.uint64)
        every.sort()
        # In sorted order, a value held ``need`` times equals the one ``need - 1`` places on.
        ahead = every[need - 1:]
        common = np.unique(ahead[ahead == every[:len(ahead)]])
        times = np.searchsorted(every, common, "right") - np.searchsorted(every, common, "left")
        return pd.DataFrame({"shingle": common.view(np.int64), "n": times})

    found = (_batches(docs, count, "shingle long, n long", 10_000).groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(most).select("shingle"))
    return np.sort(found.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def required_overlap(a: Column, b: Column, percent: int) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` must share to reach the threshold."""
    return F.ceil((a + b) * percent / F.lit(100 + percent))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with the sets of ``a`` and ``b``, and whether these reach the threshold; repeated rows may repeat a set."""
    sets = sets.dropDuplicates(["key"])  # dealt by key as the joins need it, so the sets move once
    side = lambda name: sets.select(F.col("key").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set")).cast("bigint")
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").withColumn("linked", shared * 100 >= union * percent)


def _links(compared: DataFrame) -> DataFrame:
    return compared.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _relatives(family: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs within families that can link, without those that both link with the typical text.

    ``family`` has ``key, home, linked, n, home_n, differs``: a text, its typical text, whether they link, the sizes
    of their sets, and the shingles that only one of both has. Sets of ``n`` and ``m`` shingles link if they differ in at most
    ``(n + m) * (100 - percent) / (100 + percent)``. A text that doesn't link with the typical one
    differs from it in more than that, so a relative can only link with it if both share enough
    of their differences. Then one of any ``d - enough + 1`` differences of the relative is shared: its rarest are taken.
    """
    d = F.size("differs")
    enough = F.ceil((d * (100 + percent) + (F.col("home_n") - F.col("n")) * (100 - percent) + 1) / F.lit(2 * (100 + percent)))
    marks = family.select("key", "home", "linked", (d - enough + 1).alias("take"), F.explode("differs").alias("shingle"))
    rare_first = Window.partitionBy("key").orderBy("times", "shingle")
    rarest = (marks.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("home", "shingle")))
              .withColumn("place", F.row_number().over(rare_first)).where("place <= take AND times > 1")
              .select("home", "shingle", F.col("key").alias("b"), F.col("linked").alias("b_linked")))
    apart = marks.where("NOT linked").select("home", "shingle", F.col("key").alias("a"))
    return apart.join(rarest, ["home", "shingle"]).where("a < b OR (b_linked AND a != b)").select("a", "b").distinct()


def _possible(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose outlines leave room for an overlap that reaches the threshold."""
    side = lambda name: outlines.select(*[F.col(c).alias(name + end) for c, end in (("key", ""), ("n", "_n"), ("bits", "_bits"))])
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    def most(one: str, other: str) -> Column:
        missing = (F.bit_count(F.col(f"{one}_bits")[i].bitwiseAND(F.bitwise_not(F.col(f"{other}_bits")[i]))) for i in range(16))
        return F.col(f"{one}_n") - sum(missing)

    return both.where(F.least(most("a", "b"), most("b", "a")) >= required_overlap(F.col("a_n"), F.col("b_n"), percent)).select(pairs.columns)


def _heads(cells: DataFrame) -> DataFrame:
    """``(shingle, group, low, high)``: the columns of each group, with its least and greatest set size there.

    A text without a family is a group as it is. Most texts are, so only families are moved to be gathered.
    """
    families = cells.where("NOT alone").groupBy("shingle", "group").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    return families.unionByName(cells.where("alone").select("shingle", "group", F.col("n").alias("low"), F.col("n").alias("high")))


def _enough_columns(meet: DataFrame, percent: int) -> DataFrame:
    """The group pairs that share as many columns as a pair of their texts would need.

    Two texts of ``s <= t`` shingles need more than ``(s + t) * percent / (100 + percent) - t * percent / 100``
    common columns, and share at most those that their groups share. So a large group isn't
    compared text by text with others that only have a passage in common with it.
    """
    def needed(small: str, large: str) -> Column:
        s, t = F.col(small), F.col(large)
        return (s + t) * percent / F.lit(100 + percent) - t * percent / F.lit(100)

    return (meet.groupBy("a_group", "b_group")
            .agg(F.count(F.lit(1)).alias("shared"), *[f(c).alias(c) for f, c in (
                (F.min, "a_low"), (F.max, "a_high"), (F.min, "b_low"), (F.max, "b_high"))])
            .where(F.col("shared") > F.least(needed("a_low", "b_high"), needed("b_low", "a_high")) - 0.001))


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                         percent: int = 80, long_column: int = 32) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    Texts link from ``percent`` per cent Jaccard similarity of their sets of ``size``-word shingles.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "shingles")
    id_type = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(rows, size))

    def describe(ids: pd.Series, texts) -> pd.DataFrame:
        out, late = [], frequent.value
        for key, words in zip(ids, texts, strict=True):
            found = shingle_set(words, size)
            n = len(found)
            at = np.minimum(np.searchsorted(late, found), max(len(late) - 1, 0))
            common = late[at] == found if len(late) else np.zeros(n, bool)
            first = np.concatenate([found[~common], found[common]])[:n - -(-n * percent // 100) + 1] if n else found
            out.append((key, n, set_digest(found), int(n - common.sum()), first.view(np.int64), set_outline(found)))
        return pd.DataFrame(out, columns=["id", "n", "key", "rare", "first", "bits"])

    schema = f"id {id_type}, n long, key binary, rare long, first array<long>, bits array<long>"
    _batches(rows, describe, schema).write.parquet(f"{path}/sets")
    described = spark.read.parquet(f"{path}/sets")
    linkable = described.where("n > 0 AND id IS NOT NULL")
    outlines = linkable.select("key", "n", "bits").dropDuplicates(["key"])
    distinct = linkable.select("key", "n", "rare", "first").dropDuplicates(["key"])
    cells = distinct.select("key", "n", "rare", F.explode("first").alias("shingle"))
    # Counted in place: most columns hold one text, and a join would move all cells twice to drop them.
    (cells.withColumn("height", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("height > 1")
     .write.parquet(f"{path}/cells"))
    cells = spark.read.parquet(f"{path}/cells")

    # Long columns against their most typical text. Of two texts that link, one can link with the typical text and the
    # other be up to twice as far from it. Only texts that share a tenth of their columns with it are compared.
    reach = max(2 * percent - 100, 1)
    tall = cells.where(F.col("height") >= long_column)
    typical = tall.groupBy("shingle").agg(F.min(F.struct("rare", "key", "n")).alias("top"))
    stars = (tall.join(typical, "shingle").where("key != top.key")
             .groupBy(F.col("key").alias("a"), F.col("top.key").alias("b"))
             .agg(F.count(F.lit(1)).alias("seen"), F.max("n").alias("n"), F.max("top.n").alias("home_n"), F.max("top.rare").alias("rare"))
             .where(10 * F.col("seen") >= F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1)
             .where(F.least("n", "home_n") * 100 >= F.greatest("n", "home_n") * reach)
             .select("a", "b", "n", "home_n", "rare"))
    (_possible(stars, outlines, reach)
     .withColumn("home", F.min(F.struct("rare", "b")).over(Window.partitionBy("a"))["b"])
     .write.parquet(f"{path}/stars"))
    stars = spark.read.parquet(f"{path}/stars")
    _sets_of(rows, linkable, stars, size).write.parquet(f"{path}/star-sets")
    differs = F.concat(F.array_except("a_set", "b_set"), F.array_except("b_set", "a_set"))
    (_compared(stars, spark.read.parquet(f"{path}/star-sets"), percent)
     .select("a", "b", "n", "home_n", "home", "linked", F.when(F.col("home") == F.col("b"), differs).alias("differs"))
     .write.parquet(f"{path}/compared"))
    compared = spark.read.parquet(f"{path}/compared")
    family = compared.where("home = b").withColumnRenamed("a", "key")
    placed = family.select("key", "home")
    homes = placed.select(F.col("home").alias("key"), "home").distinct().join(placed, "key", "left_anti")
    (cells.join(placed.unionByName(homes), "key", "left")
     .select("key", "n", "shingle", F.coalesce("home", "key").alias("group"), F.col("home").isNull().alias("alone"))
     .write.parquet(f"{path}/grouped"))
    cells = spark.read.parquet(f"{path}/grouped")

    # All other products: between texts of different groups.
    heads = _heads(cells)
    left, right = (heads.select("shingle", *[F.col(c).alias(f"{s}_{c}") for c in ("group", "low", "high")]) for s in "ab")
    meet = left.join(right, "shingle").where("a_group < b_group").where(
        (F.col("a_high") * 100 >= F.col("b_low") * percent) & (F.col("b_high") * 100 >= F.col("a_low") * percent))
    # Texts meet once per pair of groups, not once per column that these share.
    members = cells.select("group", "key").distinct()
    a, b = (members.select(F.col("group").alias(f"{s}_group"), F.col("key").alias(s)) for s in "ab")
    near = _enough_columns(meet, percent).select("a_group", "b_group").join(a, "a_group").join(b, "b_group").select("a", "b")
    _possible(near.unionByName(_relatives(family, percent)), outlines, percent).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    _sets_of(rows, linkable, pairs, size).write.parquet(f"{path}/pair-sets")
    links = _links(_compared(pairs, spark.read.parquet(f"{path}/pair-sets"), percent)).unionByName(_links(compared))

    # Components by the smallest document id.
    owners = linkable.groupBy("key").agg(F.min("id").alias("owner"))
    owner = lambda name: owners.select(F.col("key").alias(name), F.col("owner").alias(f"{name}_id"))
    edges = links.join(owner("src"), "src").join(owner("dst"), "dst").select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    labels = component_labels(edges)
    classes = (owners.join(labels, owners["owner"] == labels["node"], "left")
               .select("key", F.coalesce("component", "owner").alias("component")))
    known = described.where("n > 0").join(classes, "key", "left").select("id", "n", "component")
    return known.unionByName(described.where("n = 0").select("id", "n", F.col("id").alias("component"))).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))


def _sets_of(rows: DataFrame, linkable: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """``(key, shingles)`` of the texts that occur in ``pairs``, read from the texts again."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    one = linkable.join(asked, "key", "left_semi").groupBy("key").agg(F.min("id").alias("id"))

    def sets(keys: pd.Series, texts) -> pd.DataFrame:
        # Rows that share an id can hold other texts: only the set that was asked for counts.
        found = [(key, shingle_set(words, size)) for key, words in zip(keys, texts, strict=True)]
        return pd.DataFrame([(key, s.view(np.int64)) for key, s in found if set_digest(s) == key], columns=["key", "shingles"])

    texts = rows.join(broadcast_if_small(one), "id").select(F.col("key").alias("id"), "text")
    return _batches(texts, sets, "key binary, shingles array<long>")
