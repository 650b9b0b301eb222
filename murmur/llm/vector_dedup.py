"""Near-duplicate vectors by Euclidean p-stable hashing.

Normalised vectors are projected on random Gaussian directions and the projections are cut into
intervals; ``hashes`` intervals together name a bucket, and ``tables`` independent sets of
directions give a pair that many chances to share one. With the defaults a pair at cosine 0.9
shares a bucket with probability 0.97, one at 0.95 with 0.9996. Every pair that shares a bucket is
compared exactly, in double precision.

A pair is counted in the first table where it meets, so link counts need no list of pairs. Buckets
that outgrow ``block_rows`` are cut into blocks, and each pair of blocks is a task of its own.
Identical vectors are compared once and counted as often as they occur.

Defined cases: vectors that are null, empty, zero or hold null or non-finite components link with
nothing, as do rows without an id; vectors of different length never link; an empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.graph import component_labels
from murmur.session import fresh_dir


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of tiny numbers
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Buckets:
    """The bucket of every vector in every table; the same directions in every task."""

    def __init__(self, tables: int, hashes: int, width: float, seed: int):
        self.tables, self.hashes, self.width, self.seed = tables, hashes, width, seed

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([self.seed, unit.shape[1]])
        n = self.tables * self.hashes
        cells = np.floor((unit @ rng.standard_normal((unit.shape[1], n)) + rng.uniform(0, self.width, n)) / self.width)
        odd = rng.integers(1, 2**62, n, dtype=np.int64) * 2 + 1
        mixed = (cells.astype(np.int64) * odd).reshape(len(unit), self.tables, self.hashes).sum(axis=2)
        return mixed ^ (mixed >> 31)


def link_block(unit: np.ndarray, copies: np.ndarray, buckets: np.ndarray, table: int, threshold: float,
               left: np.ndarray, links: np.ndarray, root: np.ndarray) -> None:
    """Compare the rows of one bucket; add to ``links`` and join ``root`` labels in place.

    ``left`` is None, or marks the rows to compare with the unmarked ones alone.
    """
    near = unit @ unit.T >= threshold
    if left is not None:
        near &= left[:, None] & ~left[None, :]
    i, j = np.nonzero(near if left is not None else np.triu(near, 1))
    new = ~(buckets[i, :table] == buckets[j, :table]).any(axis=1) if table else np.ones(len(i), bool)
    i, j = i[new], j[new]
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    while len(i):
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        if (root == before).all():
            break


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, tables: int = 32, hashes: int = 10, width: float = 1.8,
                           block_rows: int = 1024, seed: int = 5) -> DataFrame:
    """One row per vector: ``id_col, n_links, component_id, kept``."""
    spark = vectors.sparkSession
    path = fresh_dir(spark, "vectors")
    id_type = dict(vectors.dtypes)[id_col]
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = rows.where(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    good.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    bucket_of = Buckets(tables, hashes, width, seed)

    def sign(batches):
        for batch in batches:
            for _, same in batch.groupby(batch["v"].map(len)):
                found = bucket_of(_unit(np.stack(same["v"].to_numpy())))
                yield pd.DataFrame({"id": np.repeat(same["id"].to_numpy(), tables),
                                    "dim": len(same["v"].iloc[0]),
                                    "tab": np.tile(np.arange(tables), len(same)), "bucket": found.ravel()})

    (distinct.select("id", "v").mapInPandas(sign, f"id {id_type}, dim int, tab int, bucket long")
     .write.parquet(f"{path}/signed"))
    signed = spark.read.parquet(f"{path}/signed")
    sizes = signed.groupBy("dim", "tab", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = signed.join(sizes, ["dim", "tab", "bucket"])

    # Small buckets share a task; a large one is a grid of blocks, and a row goes to its row and column.
    cells = max(1, signed.count() // (4 * block_rows))
    blocks = F.ceil(F.col("n") / block_rows)
    own = F.pmod(F.xxhash64("id"), blocks)
    pairs = F.when(blocks == 1, F.array(F.struct(F.lit(-1).cast("bigint").alias("a"), F.lit(-1).cast("bigint").alias("b")))) \
        .otherwise(F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1),
                               lambda k: F.struct(F.least(own, k).alias("a"), F.greatest(own, k).alias("b"))))
    placed = met.select("id", "dim", "tab", "bucket", own.alias("own"), F.explode(pairs).alias("p")).select(
        "id", "dim", "tab", "bucket", "own", "p.a", "p.b",
        F.when(F.col("p.a") < 0, F.pmod("bucket", F.lit(cells))).otherwise(F.col("bucket")).alias("cell"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket", kind="stable")
        unit = _unit(np.stack(rows["v"].to_numpy()))
        copies, found = rows["copies"].to_numpy(), bucket_of(unit)
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        table, a, b = int(rows["tab"].iloc[0]), int(rows["a"].iloc[0]), int(rows["b"].iloc[0])
        cuts = np.flatnonzero(np.diff(rows["bucket"].to_numpy())) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            left = None if a == b else rows["own"].to_numpy()[lo:hi] == a
            part = np.arange(hi - lo)
            link_block(unit[lo:hi], copies[lo:hi], found[lo:hi], table, threshold, left, links[lo:hi], part)
            root[lo:hi] = lo + part
        ids = rows["id"].to_numpy()
        out = pd.DataFrame({"id": ids, "links": links, "root": ids[root]})
        return out[out["links"] > 0]

    (placed.join(distinct, "id").groupBy("dim", "tab", "cell", "a", "b")
     .applyInPandas(compare, f"id {id_type}, links long, root {id_type}").write.parquet(f"{path}/links"))
    found = spark.read.parquet(f"{path}/links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    known = (distinct.join(counts, "id", "left").join(labels.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("v").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    joined = rows.join(known, (F.col("v") == F.col("same")) & F.col("id").isNotNull(), "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
