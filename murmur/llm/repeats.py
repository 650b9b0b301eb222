"""Removal of passages that occur more than once, by prefix-free parsing of the corpus.

Every byte that lies in a string of ``length`` bytes which starts at a second place too is removed.
A rolling hash sets triggers: in every window of ``length`` bytes, the ``gram`` bytes with the
smallest hash. Windows with the same trigger follow each other, and together they are a phrase.
Triggers depend on the text alone, so repeated text is parsed into the same phrases wherever it
stands, and only the dictionary of distinct phrases needs a closer look:

* A trigger that occurs once has no repeated window; most text ends here.
* A phrase that occurs twice repeats in all its windows.
* Of phrases that share a trigger but differ, one occurrence each enters the dictionary. Its windows
  are brought together by their hashes, and those that two dictionary entries hold are repeated.

Grouping the dictionary's windows by a 64-bit hash takes the place of sorting its suffixes: removal
needs to know which suffixes agree in their first ``length`` bytes, not their order.

Defined cases: a null text counts as empty; rows that repeat id and text repeat each other; a text
shorter than ``length`` is never changed; removal may cut a character of several bytes; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.words import mixed
from murmur.operators.joins import broadcast_if_small
from murmur.session import fresh_dir

_SEGMENT = 1 << 18  # windows parsed at a time
_POSITION = np.uint64((1 << 20) - 1)


class RollingHash:
    """Hashes of substrings from running sums; equal strings agree wherever they stand."""

    def __init__(self, most_bytes: int):
        base = 0x9E3779B97F4A7C15
        powers = np.full(most_bytes + 1, base, np.uint64)
        inverse = np.full(most_bytes + 1, pow(base, -1, 2**64), np.uint64)
        powers[0] = inverse[0] = 1
        self.powers, self.inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64))

    def sums(self, text: np.ndarray) -> np.ndarray:
        out = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.letters[text] * self.inverse[:len(text)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.powers[start])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        return mixed((sums[length:] - sums[:-length]) * self.powers[:len(sums) - length])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, in linear time."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def parse_phrases(text: bytes, rolling: RollingHash, length: int, gram: int) -> np.ndarray:
    """Rows ``trigger, phrase, first, last``: hashes, and the first and last window start."""
    every, data = [np.zeros((0, 4), np.int64)], np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, _SEGMENT):
        part = data[at:at + _SEGMENT + length - 1]
        sums = rolling.sums(part)
        grams = rolling.windows(sums, gram)
        placed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        trigger = (smallest_in_window(placed, length - gram + 1) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        last = np.append(first[1:], len(trigger)) - 1
        phrase = rolling.between(sums, first, last + length)
        every.append(np.column_stack([grams[trigger[first]].view(np.int64), phrase.view(np.int64), at + first, at + last]))
    return np.concatenate(every)


def repeated_spans(docs: DataFrame, path: str, length: int, gram: int) -> DataFrame:
    """``(key, start, end)``: byte ranges of ``(key, text)`` rows that repeat; they may overlap."""
    spark = docs.sparkSession

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(_SEGMENT + length)
        for batch in batches:
            found = [parse_phrases(text.encode(), rolling, length, gram) for text in batch["text"]]
            out = pd.DataFrame(np.concatenate(found), columns=["trigger", "phrase", "first", "last"])
            out.insert(0, "key", np.repeat(batch["key"].to_numpy(), [len(f) for f in found]))
            yield out

    (docs.mapInPandas(parse, "key long, trigger long, phrase long, first long, last long")
     .write.option("compression", "zstd").parquet(f"{path}/phrases"))
    phrases = spark.read.parquet(f"{path}/phrases")
    triggers = phrases.groupBy("trigger").agg(F.count(F.lit(1)).alias("n"), (F.min("phrase") != F.max("phrase")).alias("mixed"))
    phrases.join(triggers.where("n > 1"), "trigger").drop("n").write.option("compression", "zstd").parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    # The dictionary: one occurrence of each phrase whose trigger has others.
    place = F.struct("key", "first", "last")
    entries = shared.where("mixed").groupBy("trigger", "phrase").agg(F.min(place).alias("at"), F.count(F.lit(1)).alias("n"))
    entries.select("trigger", "phrase", "at.*", "n").write.parquet(f"{path}/dictionary")
    dictionary = spark.read.parquet(f"{path}/dictionary")

    asked = dictionary.groupBy("key").agg(F.collect_list(F.struct("first", "last", "n")).alias("spans"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(4 * length)
        for batch in batches:
            for key, text, spans in zip(batch["key"], batch["text"], batch["spans"], strict=True):
                data, out = np.frombuffer(text.encode(), np.uint8), []
                for span in spans:
                    first, last = span["first"], span["last"]
                    found = rolling.windows(rolling.sums(data[first:last + length]), length)
                    out.append(np.column_stack([found.view(np.int64), np.arange(first, last + 1),
                                                np.full(len(found), first), np.full(len(found), span["n"])]))
                rows = pd.DataFrame(np.concatenate(out), columns=["window", "start", "first", "n"])
                rows.insert(0, "key", key)
                yield rows

    ids = broadcast_if_small(asked.select("key"))
    (docs.join(ids, "key", "left_semi").join(asked, "key")
     .mapInPandas(windows, "key long, window long, start long, first long, n long")
     .write.option("compression", "zstd").parquet(f"{path}/windows"))
    every = spark.read.parquet(f"{path}/windows")
    twice = every.groupBy("window").agg(F.count(F.lit(1)).alias("held"), F.min("n").alias("least")) \
        .where("held > 1 AND least = 1").select("window")
    # A phrase has fewer windows than a window has bytes, so its first and last repeat cover all between.
    partly = (every.where("n = 1").join(twice, "window").groupBy("key", "first")
              .agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("first"))
    whole = shared.where("NOT mixed").select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    again = dictionary.where("n > 1").select("trigger", "phrase")
    known = shared.where("mixed").join(again, ["trigger", "phrase"]).select(
        "key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return whole.unionByName(known).unionByName(partly)


def cut_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the given ranges, and the number of separate ranges removed."""
    order = np.argsort(starts, kind="stable")
    kept, at, runs = [], 0, 0
    for start, end in zip(starts[order].tolist(), ends[order].tolist(), strict=True):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   gram: int = 100) -> DataFrame:
    """One row per document: ``id_col, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    ``kept`` holds the remaining bytes, or null where nothing was removed.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "repeats")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("id", "text"))
    texts = rows.select("key", "text")
    repeated_spans(texts, path, length, gram).write.option("compression", "zstd").parquet(f"{path}/spans")
    spans = spark.read.parquet(f"{path}/spans").groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, starts, ends in zip(batch["key"], batch["text"], batch["starts"], batch["ends"], strict=True):
                before = text.encode()
                kept, runs = cut_spans(before, starts, ends)
                out.append((key, len(before) - len(kept), runs, sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["key", "n_removed", "n_spans", "sha", "kept"])

    ids = broadcast_if_small(spans.select("key"))
    (texts.join(ids, "key", "left_semi").join(spans, "key")
     .mapInPandas(cut, "key long, n_removed long, n_spans long, sha string, kept binary")
     .write.option("compression", "zstd").parquet(f"{path}/cut"))
    changed = spark.read.parquet(f"{path}/cut").dropDuplicates(["key"])
    whole = rows.select("id", "key", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha"))
    return whole.join(changed, "key", "left").select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("sha", "whole_sha").alias("kept_sha256"), "kept")
