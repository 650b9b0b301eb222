"""Merkle manifest of a dataset: a root digest, and for every row a proof that leads to it.

Rows are the leaves of one tree per group; the groups' roots are the leaves of the top tree. Trees are
built by time-forward processing. A node is labelled by level and position, and sends its digest to
its parent's label. Messages wait in a queue ordered by label: between tasks that queue is a sorted
shuffle, within a task it is a heap over one block of neighbouring nodes. A second sweep runs through
the labels backwards and hands every node its proof: its siblings, followed by its parent's proof.
A group of any size is many blocks, so no task holds more than ``FAN ** LEVELS`` nodes at a time.

Defined cases: a null value is hashed as ``-``; a null group comes first, a null id comes first in its
group; rows that repeat an id are separate leaves, ordered by digest; the root of a single row is its
own leaf digest; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.joins import broadcast_if_small
from murmur.operators.ranking import global_rank
from murmur.session import fresh_dir

FAN = 16  # children of a node
LEVELS = 2  # levels that one task climbs at a time

OWN, LEVEL_END = "*", "\n"  # in a proof: the node's own place among its siblings, the end of a level


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values in order, each as byte count, colon and text; null as ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: int) -> int:
    """Levels to climb from a level of so many nodes: up to its root, at most ``LEVELS``."""
    levels = 0
    while nodes > 1 and levels < LEVELS:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def forward(digests: Sequence[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node ``(level, index)`` up to ``levels`` above a row of nodes."""
    queue = [(0, i, i, digest) for i, digest in enumerate(digests)]  # receiver's label, sender's place, message
    nodes = {}
    while queue:
        level, index = label = queue[0][:2]
        inbox = []
        while queue and queue[0][:2] == label:
            inbox.append(heappop(queue)[3])
        nodes[label] = _digest("".join(inbox)) if level else inbox[0]
        if level < levels:
            heappush(queue, (level + 1, index // FAN, index, nodes[label]))
    return nodes


def backward(nodes: Mapping[tuple[int, int], str], proof: str) -> Iterator[tuple[int, str]]:
    """``(index, proof)`` of the lowest nodes, last one first, given the proof of the highest."""
    level, index = max(nodes)
    queue = [(-level, -index, proof)]
    while queue:
        level, index, proof = heappop(queue)
        level, index = -level, -index
        if not level:
            yield index, proof
            continue
        places = range(index * FAN, (index + 1) * FAN)
        run = [nodes[level - 1, i] for i in places if (level - 1, i) in nodes]
        for i in range(len(run)):
            step = "".join(run[:i]) + OWN + "".join(run[i + 1:]) + LEVEL_END
            heappush(queue, (1 - level, -(index * FAN + i), step + proof))


def fold(digest: str, proof: str) -> str:
    """The root that a leaf's digest and its proof lead to."""
    for siblings in proof.split(LEVEL_END)[:-1]:
        digest = _digest(siblings.replace(OWN, digest))
    return digest


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _block(row: dict) -> tuple:
    return row["part"], row["block"]


def _climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks of nodes in order to the node above each block."""
    for (part, block), rows in groupby(_rows(batches), _block):
        rows = list(rows)
        left, levels = rows[0]["n"], _levels(rows[0]["n"])
        digest = forward([row["digest"] for row in rows], levels)[levels, 0]
        for _ in range(levels):
            left = -(-left // FAN)
        yield pa.RecordBatch.from_pydict({"part": [part], "pos": [block], "digest": [digest], "n": [left]})


def _descend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks of nodes, each after the message with its upper node's proof, to every node's proof."""
    batches = iter(batches)
    first = next(batches, None)
    if first is None:
        return
    id_type = first.schema.field("id").type

    def all_batches():
        yield first
        yield from batches

    for _, (message, *rows) in groupby(_rows(all_batches()), _block):
        nodes = forward([row["digest"] for row in rows], _levels(rows[0]["n"]))
        found = [(rows[i], proof) for i, proof in backward(nodes, message["proof"])]
        folded = [row["received"] and fold(row["received"], proof) for row, proof in found]
        own = {name: [row[name] for row, _ in found] for name in ("part", "pos", "digest", "id")}
        yield pa.RecordBatch.from_arrays(
            [pa.array(own["part"], pa.int64()), pa.array(own["pos"], pa.int64()), pa.array(own["digest"], pa.string()),
             pa.array(own["id"], id_type), pa.array([proof for _, proof in found], pa.string()),
             pa.array([message["subroot"]] * len(found), pa.string()), pa.array([message["root"]] * len(found), pa.string()),
             pa.array(folded, pa.string())],
            ["part", "pos", "digest", "id", "proof", "subroot", "root", "folded_root"])


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("part", "block").sortWithinPartitions("part", "block", "pos")


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / FAN ** LEVELS))


def _build(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Tables of ``(part, pos, digest, n)`` from the leaves to one root per part, ``LEVELS`` apart."""
    rounds = [leaves]
    while True:
        above = f"{path}/{len(rounds)}"
        nodes = _in_blocks(_with_block(rounds[-1].select("part", "pos", "digest", "n")))
        nodes.mapInArrow(_climb, "part long, pos long, digest string, n long").write.parquet(above)
        rounds.append(leaves.sparkSession.read.parquet(above))
        if rounds[-1].where("n > 1").isEmpty():
            return rounds


def _prove(rounds: list[DataFrame], messages: DataFrame) -> DataFrame:
    """The proof of every leaf, from ``messages`` of ``(part, block, proof, subroot, root)`` for the roots."""
    id_type = dict(rounds[0].dtypes).get("id", "string")
    for nodes in reversed(rounds[:-1]):
        for name, kind in (("id", id_type), ("received", "string")):
            if name not in nodes.columns:
                nodes = nodes.withColumn(name, F.lit(None).cast(kind))
        both = _with_block(nodes).unionByName(messages.withColumn("pos", F.lit(-1)), allowMissingColumns=True)
        found = _in_blocks(both).mapInArrow(
            _descend, f"part long, pos long, digest string, id {dict(nodes.dtypes)['id']}, proof string, subroot string, "
                      "root string, folded_root string")
        messages = found.select("part", F.col("pos").alias("block"), "proof", "subroot", "root")
    return found


def merkle_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                    received: Mapping[str, str] | None = None) -> DataFrame:
    """One row per document: ``id_col, leaf, subroot, root, proof, folded_root, verified``.

    ``proof`` has one line per level with the siblings' digests from left to right and ``*`` for the node
    itself. To check a delivered copy, ``received`` names for a hashed column the one that holds its
    delivered values; ``folded_root`` is the root they lead to, ``verified`` whether that is the root.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "manifest")
    arrived = [F.col((received or {}).get(name, name)) for name in columns]
    (docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("group"),
                 leaf_digest([F.col(name) for name in columns]).alias("digest"), leaf_digest(arrived).alias("received"))
     .write.parquet(f"{path}/digests"))
    ordered = global_rank(spark.read.parquet(f"{path}/digests"),
                          [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("digest"), F.asc("received")])
    groups = ordered.groupBy("group").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = global_rank(groups, [F.asc_nulls_first("group")], "part").withColumnRenamed("group", "of")
    leaves = ordered.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("of"))).select(
        "part", (F.col("rank") - F.col("first")).alias("pos"), "digest", "n", "id", "received")

    trees = _build(leaves, f"{path}/trees")
    n_groups = groups.count()
    tops = trees[-1].select(F.lit(0).cast("bigint").alias("part"), (F.col("part") - 1).alias("pos"), "digest",
                            F.lit(n_groups).cast("bigint").alias("n"))
    top = _build(tops, f"{path}/top")
    start = top[-1].select("part", F.col("pos").alias("block"), F.lit("").alias("proof"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    subroots = _prove(top, start).select((F.col("pos") + 1).alias("part"), F.lit(0).cast("bigint").alias("block"), "proof",
                                         F.col("digest").alias("subroot"), "root")
    return _prove(trees, subroots).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings in a proof, level by level."""
    return F.sha2(F.replace(F.replace(proof, F.lit(OWN), F.lit("")), F.lit(LEVEL_END), F.lit("")), 256)
