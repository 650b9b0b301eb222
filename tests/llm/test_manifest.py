"""The Merkle manifest against a plain recursive version."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from murmur.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, part long, new string"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests):
    """The root, and every leaf's siblings with its own place, level by level."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 16] for i in range(0, len(digests), 16)]
        for leaf, i in enumerate(at):
            run = runs[i // 16]
            proofs[leaf].append((run[:i % 16], run[i % 16 + 1:]))
            at[leaf] = i // 16
        digests = [_hash("".join(run)) for run in runs]
    return digests[0], proofs


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaf_of = lambda r, text: _leaf((r[0], r[3], r[2], r[4], text))
    trees = {}
    for name in order:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1])))
        trees[name] = members, *_tree([leaf_of(r, r[1]) for r in members])
    root, above = _tree([trees[name][1] for name in order])
    out = []
    for name, upper in zip(order, above):
        members, subroot, proofs = trees[name]
        for row, own in zip(members, proofs):
            folded = leaf_of(row, row[7])
            for left, right in own + upper:
                folded = _hash("".join(left) + folded + "".join(right))
            siblings = "".join("".join(left + right) for left, right in own + upper)
            out.append((row[0], leaf_of(row, row[1]), subroot, root, _hash(siblings), folded, folded == root))
    return out


def _rows(sizes, rng):
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Été", "One Two", "x" * 5000, f"Text {rng.random()}"])
            rows.append((len(rows) * 7 % 5003, text, rng.choice(["en", None]), source, rng.choice([None, 3]), "clash", 1,
                         text.lower() if text and rng.random() < 0.3 else text))
    return rows


@pytest.mark.parametrize("sizes", [
    {"b": 600, None: 17, "a": 1, "é": 256, "": 16, "z": 257}, {"only": 40}, {"only": 1}, {f"s{i}": 2 for i in range(300)}])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = _rows(sizes, random.Random(5))
    random.Random(6).shuffle(rows)
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), received={"text": "new"})
    found = found.withColumn("proof", manifest.proof_digest(F.col("proof")))
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows))


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "a", None, "s", 1, None, None, "a"), (4, "b", None, "s", 1, None, None, "b")] * 2
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
