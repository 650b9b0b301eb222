"""Packing documents into fixed-length sequences by cutting-stock column generation.

Every document is tokenised, ended with a separator and cut into full sequences and one rest. The
rests are packed: their lengths make a histogram of at most ``length / step`` bars, and a linear
program over patterns (sets of lengths that fit one sequence) finds how often to use each. Patterns
are priced by a knapsack recursion, so the program only ever sees useful ones. Its solution is
rounded down, and what remains is packed first-fit. Ranked by position, the rests of a length take
their places in the patterns through a join with the small pattern table.

The linear program works on the histogram alone, so its cost doesn't grow with the corpus; all work
on documents and pieces is spread.

Defined cases: a null text counts as empty and is a document of one separator; repeated rows are
packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import fresh_dir


#: How patterns end that cut text into runs of letters, single digits and runs of other characters.
LETTER_RUNS = r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordTokens:
    """Token ids of many texts at once, one tokenizer call per new word.

    For tokenizers that never join text across white space. If they also cut between letters and
    punctuation, so does this class, as there are far fewer words without their punctuation. Ids of
    words are kept from call to call; beyond ``most_words``, only those of the last texts stay.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 600_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.most_words = most_words
        settings = json.loads(tokenizer_json)
        self.added = [token["content"] for token in settings.get("added_tokens") or []]
        first = settings.get("pre_tokenizer") or {}
        first = (first.get("pretokenizers") or [first])[0]
        self.cuts_punctuation = (first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
                                 and first["pattern"].get("Regex", "").endswith(LETTER_RUNS))

    def words(self, texts: pa.Array) -> pa.Array:
        """The list of words of every text."""
        texts = texts.cast(pa.large_string())
        if self.cuts_punctuation:
            cut = pc.replace_substring_regex(texts, r"([A-Za-z])([!-/:-@\[-`{-~])", r"\1 \2")
            for token in self.added:  # these are found before any cut, even within words
                cut = pc.if_else(pc.match_substring(texts, token), texts, cut)
            texts = cut
        return pc.ascii_split_whitespace(texts)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin, with the end of the last."""
        lists = self.words(texts)
        places = lists.flatten().dictionary_encode()
        words = places.dictionary.to_pylist()
        if len(self.known) > self.most_words:
            self.known = {w: self.known[w] for w in words if w in self.known}
        new = [w for w in words if w not in self.known]
        for some in batched(new, 5000):  # encodings take much more memory than their ids
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, found, strict=True))
        ids = [self.known[w] for w in words]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        every = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<u4")).take(places.indices)
        return every.flatten().to_numpy(), every.offsets.to_numpy()[lists.offsets.to_numpy()]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One instance per process, so that later tasks find the words of earlier ones."""
    return WordTokens(tokenizer_json)


def cut_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, length: int,
                  separator: int, batch_rows: int = 1000) -> DataFrame:
    """``(id, start, length, ids_crc32, doc_tokens)``: full sequences and one rest per document."""
    end = np.array([separator], "<u4").tobytes()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)
        for batch in (whole.slice(at, batch_rows) for whole in batches for at in range(0, whole.num_rows, batch_rows)):
            every, begins = tokens(batch.column("text"))
            out = []
            for row, (low, high) in enumerate(pairwise(begins.tolist())):
                ids = every[low:high].tobytes() + end
                n = len(ids) // 4
                out += [(row, at, min(length, n - at), zlib.crc32(ids[4 * at:4 * (at + length)]), n)
                        for at in range(0, n, length)]
            rows, *columns = (pa.array(column, pa.int64()) for column in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), *columns], names)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, f"id {dict(rows.dtypes)['id']}, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable set of items of sizes 1, 2, ... that fits ``room`` (knapsack recursion)."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for r in range(1, room + 1):
        sizes = min(r, len(worth))
        gains = value[r - sizes:r][::-1] + worth[:sizes]
        last[r] = int(gains.argmax())
        value[r] = gains[last[r]]
        if value[r - 1] >= value[r]:
            value[r], last[r] = value[r - 1], -1
    counts, r = np.zeros(len(worth), int), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            counts[last[r]] += 1
            r -= last[r] + 1
    return float(value[room]), counts


def pack_histogram(demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` pairs that together hold exactly ``demand[i]`` items of size ``i + 1``."""
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    sizes, wanted = used + 1, demand[used].astype(float)
    basis = np.diag(room // sizes).astype(float)  # one pattern per column
    for _ in range(50 * len(used)):
        worth = np.zeros(room)
        worth[used] = np.linalg.solve(basis.T, np.ones(len(used)))
        value, pattern = best_pattern(np.maximum(worth, 0), room)
        if value <= 1 + 1e-9:
            break
        column = np.where(worth[used] > 0, pattern[used], 0).astype(float)
        times, change = np.linalg.solve(basis, wanted), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    times = np.floor(np.maximum(np.linalg.solve(basis, wanted), 0) + 1e-6).astype(int)
    left, plan = demand.astype(int).copy(), []
    for n, column in zip(times, basis.T.round().astype(int), strict=True):
        n = min([int(n), *(left[used[i]] // column[i] for i in np.flatnonzero(column))])
        if n > 0 and column.any():
            pattern = np.zeros(len(demand), int)
            pattern[used] = column
            left -= n * pattern
            plan.append((n, pattern))
    while left.any():  # what rounding left over, longest first
        pattern, space = np.zeros(len(demand), int), room
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], space // (i + 1))
            space -= pattern[i] * (i + 1)
        n = int(min(left[i] // pattern[i] for i in np.flatnonzero(pattern)))
        left -= n * pattern
        plan.append((n, pattern))
    return plan


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048, separator: int = 1, step: int = 16, slice_rows: int = 10_000) -> DataFrame:
    """One row per piece: ``id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    (cut_documents(docs, id_col, text_col, tokenizer_json, length, separator)
     .withColumn("row", F.monotonically_increasing_id())
     .withColumn("bar", F.ceil(F.col("length") / step).cast("int")).write.parquet(path))
    pieces = spark.read.parquet(path)
    rests = pieces.where(F.col("length") < length)

    room = length // step
    demand = np.zeros(room, int)
    for bar in rests.groupBy("bar").count().collect():
        demand[bar["bar"] - 1] = bar["count"]
    places, sequences, taken = [], 0, np.zeros(room, int)
    for times, pattern in pack_histogram(demand, room):
        for i in np.flatnonzero(pattern):
            places.append((int(i) + 1, int(taken[i]), int(taken[i] + times * pattern[i]), sequences, int(pattern[i])))
            taken[i] += times * pattern[i]
        sequences += times
    plan = spark.createDataFrame(places, "bar int, low long, high long, first long, each long")

    # Rank within a length: position in a slice, plus the rests of that length in earlier slices.
    sliced = rests.withColumn("slice", F.floor(F.col("row") / slice_rows))
    earlier = Window.partitionBy("bar").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("bar", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        "bar", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("bar", "slice").orderBy("row"))
    ranked = sliced.withColumn("nth", nth).join(counts, ["bar", "slice"]).withColumn(
        "rank", F.col("before") + F.col("nth") - 1).drop("nth", "before", "slice")
    # The plan has a few rows per bar of the histogram, whatever the corpus.
    placed = ranked.join(F.broadcast(plan), "bar").where("rank >= low AND rank < high").withColumn(
        "sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row").rowsBetween(Window.unboundedPreceding, -1)
    columns = [F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    packed = placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    full = pieces.where(F.col("length") == length).withColumn("sequence_id", F.col("row") + sequences) \
        .withColumn("offset", F.lit(0).cast("bigint"))
    return packed.select(*columns).unionByName(full.select(*columns))
