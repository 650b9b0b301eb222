"""Spelling variants: words one edit apart, and the frequent form that each rare one stands for.

The pairs are those that the vocabulary's minimal acceptor, a transducer that makes one edit, and the
acceptor again accept when composed. No task holds the whole vocabulary: two words that differ at one
place agree before or after it, so the composition is split by where the edit lies. Each part starts
from the state that one shared beginning leads to (with a shared ending cut off) and edits only the
letters between. Parts start as halves of the words. A part that many words share is halved again
until it is small; at a single place it can hold no more words than there are letters.

Defined cases: null words and words that are too short or too rare do not count; words without a near
word are returned with ``n_near`` 0; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.session import fresh_dir

State = tuple[bool, dict[str, int], int]  # whether a word may end here, arcs by letter, words that start here


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text, with only A to Z lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def minimal_acceptor(words: Sequence[str]) -> list[State]:
    """The states of the smallest automaton that accepts the sorted, distinct ``words``; the last one starts."""
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[tuple[bool, dict[str, int]]] = [(False, {})]  # states that later words may still add to
    last = ""

    def close(down_to: int) -> None:
        while len(path) > down_to:
            final, arcs = path.pop()
            key = (final, *arcs.items())
            if key not in known:
                known[key] = len(states)
                states.append((final, arcs, final + sum(states[to][2] for to in arcs.values())))
            if path:
                path[-1][1][last[len(path) - 1]] = known[key]

    for word in words:
        shared = len(commonprefix((last, word)))
        close(shared + 1)
        path += [(False, {}) for _ in word[shared:]]
        path[-1] = True, path[-1][1]
        last = word
    close(0)
    return states


def _shared_endings(states: list[State], one: int, other: int) -> Iterator[str]:
    """What both states accept."""
    ahead = [(one, other, "")]
    while ahead:
        one, other, ending = ahead.pop()
        (final, arcs, _), (other_final, other_arcs, _) = states[one], states[other]
        if final and other_final:
            yield ending
        ahead += [(to, other_arcs[letter], ending + letter) for letter, to in arcs.items() if letter in other_arcs]


def _edits(states: list[State], at: int) -> Iterator[tuple[str, str]]:
    """Pairs of endings from one state that differ by one edit made right here.

    An added letter differs from the next one, so each pair has a single place for its edit.
    """
    final, arcs, _ = states[at]
    for letter, to in arcs.items():
        if final and states[to][0]:
            yield "", letter
        for other, other_to in arcs.items():
            if letter < other:
                for ending in _shared_endings(states, to, other_to):
                    yield letter + ending, other + ending
            if letter != other and other in states[to][1]:
                for ending in _shared_endings(states, other_to, states[to][1][other]):
                    yield other + ending, letter + other + ending


def one_edit_pairs(words: Sequence[str]) -> Iterator[tuple[str, str]]:
    """All pairs of the sorted, distinct ``words`` that are one edit apart, the shorter one first."""
    states = minimal_acceptor(words)
    edits: dict[int, list[tuple[str, str]]] = {}
    ahead = [(len(states) - 1, "")]
    while ahead:
        at, begun = ahead.pop()
        if states[at][2] < 2:
            continue
        if at not in edits:
            edits[at] = list(_edits(states, at))
        yield from ((begun + one, begun + other) for one, other in edits[at])
        ahead += [(to, begun + letter) for letter, to in states[at][1].items()]


def _compare(part: pd.DataFrame) -> pd.DataFrame:
    """Per word and part: the number of near words and the most frequent of them."""
    parts: dict[tuple, dict[str, int]] = {}
    cut = [part[name].tolist() for name in ("word", "n", "size", "start", "stop")]
    for word, n, size, start, stop in zip(*cut, strict=True):
        end = len(word) - max(size - stop, 0)
        parts.setdefault((size, start, stop, word[:start], word[end:]), {})[word[start:end]] = n
    found = []
    for (size, start, stop, head, tail), counts in parts.items():
        if len(counts) < 2:
            continue
        best: dict[str, list] = {}
        inner = size - start - len(tail)
        for pair in one_edit_pairs(sorted(counts)):
            # Pairs of the longer words belong to the parts of their own size, edits behind the last letter to the next part.
            if len(pair[0]) != inner or (stop <= size and pair[1][:-1] == pair[0]):
                continue
            for word, near in (pair, pair[::-1]):
                rank = (-counts[near], near)
                if word in best:
                    best[word][0] += 1
                    best[word][1] = min(best[word][1], rank)
                else:
                    best[word] = [1, rank]
        found += [(head + word + tail, n_near, -less, head + near + tail) for word, (n_near, (less, near)) in best.items()]
    return pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])


def _part_key() -> list[Column]:
    """What the words of one part share: see ``_halves``."""
    tail = F.greatest(F.col("size") - F.col("stop"), F.lit(0))
    return [F.col("size"), F.col("start"), F.col("stop"), F.substring("word", F.lit(1), F.col("start")).alias("head"),
            F.substring("word", F.length("word") - tail + 1, tail).alias("tail")]


def _halves(parts: DataFrame) -> DataFrame:
    """Split parts ``(word, n, size, start, stop)``: the shorter word has ``size`` letters, edits lie in ``[start, stop)``."""
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    both = F.array(F.struct(F.col("start"), middle.alias("stop")), F.struct(middle.alias("start"), F.col("stop")))
    return (parts.withColumn("half", F.explode(both)).select("word", "n", "size", "half.start", "half.stop")
            .where("start < stop"))


def near_words(words: DataFrame, largest_part: int = 20_000, rows_per_task: int = 100_000) -> DataFrame:
    """``(word, n_near, near_n, near)`` for each of the distinct ``words`` ``(word, n)`` that has a near word."""
    spark = words.sparkSession
    path = fresh_dir(spark, "spelling")
    length = F.length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).select(
        "*", F.lit(0).alias("start"), (F.col("size") + 1).alias("stop"))
    open_parts, done, turn = _halves(whole), [], 0
    while open_parts is not None:
        open_parts.write.parquet(f"{path}/{turn}")
        parts = spark.read.parquet(f"{path}/{turn}")
        large = (parts.where("stop - start > 1").groupBy(*_part_key()).agg(F.count(F.lit(1)).alias("words"))
                 .where(F.col("words") > largest_part).drop("words"))
        if large.isEmpty():
            done.append(parts)
            break
        keyed = parts.select("word", "n", *_part_key())
        names = ["size", "start", "stop", "head", "tail"]
        done.append(keyed.join(large, names, "left_anti").select(*parts.columns))
        open_parts, turn = _halves(keyed.join(large, names, "left_semi").select(*parts.columns)), turn + 1
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    tasks = max(1, -(-rows.count() // rows_per_task))
    found = (rows.withColumn("task", F.pmod(F.xxhash64(*_part_key()), F.lit(tasks))).groupBy("task")
             .applyInPandas(_compare, "word string, n_near long, near_n long, near string"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
            .select("word", "n_near", (-F.col("top.less")).alias("near_n"), F.col("top.near").alias("near")))


def _last_forms(forms: DataFrame, path: str) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: where following the forms ends. Each turn doubles the steps taken."""
    roots, turn = forms.select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
         .write.parquet(f"{path}/{turn}"))
        roots = forms.sparkSession.read.parquet(f"{path}/{turn}")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        turn += 1


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3,
                      dominance: int = 2) -> DataFrame:
    """One row per distinct word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row for every occurrence. A word's form is its most frequent near word, if that
    is at least ``dominance`` times as frequent; ``root`` is where the chain of forms ends.
    """
    spark = words.sparkSession
    path = fresh_dir(spark, "variants")
    (words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length).groupBy("word")
     .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).write.parquet(f"{path}/words"))
    counted = spark.read.parquet(f"{path}/words")
    dominant = F.col("near_n") >= dominance * F.col("n")
    (counted.join(near_words(counted), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, F.col("near")).alias("form"),
             F.when(dominant, F.col("near_n")).alias("form_n")).write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    roots = _last_forms(forms.where("form IS NOT NULL"), f"{path}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
