"""Secrets in texts: known key formats, and values after a credential's name that are hard to guess.

How hard a value is to guess is the cost of its cheapest segmentation. A segment is a word (its rank in
the corpus's own word list), a date or year, a repeat of what comes before it, a walk over neighbouring
keys or along the alphabet, or a character tried out. Costs are decimal logarithms of the guesses needed
and add up, so one pass over the value finds the minimum. ``password: required`` costs little and is
left alone; ``passphrase: vK9#x...`` is reported. Words are counted over the whole corpus; only the
``most_words`` commonest are tried as words, as by anyone who guesses from a list.

Defined cases: a null or empty text has no spans; repeated rows get equal results; an empty table gives
an empty result. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.spelling import letter_runs
from murmur.operators.ranking import global_rank

KINDS = ("assign", "access", "hex", "guess")
_NAMED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[\x20_-]?key)"""
                      r"""["']?\x20*(?:=>|[:=])\x20*["']?([^\s"'<>]+)""", re.A | re.I)
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")  # every match of the two patterns above holds one

_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d", re.A)
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_LOOKALIKES = str.maketrans("4@310$57", "aaeiosst")
_LONGEST_PERIOD = 8
_WORD_LENGTHS = 3, 30  # of the words that are tried; a longer one is put together from parts


def _neighbours() -> set[str]:
    """Pairs of characters that follow each other on a keyboard or in the alphabet."""
    place = {key: (row, column) for row, keys in enumerate(_KEY_ROWS) for column, key in enumerate(keys)}
    near = {a + b for a, (r, c) in place.items() for b, (s, d) in place.items()
            if a != b and abs(r - s) <= 1 and abs(c - d) <= 1}
    letters = "abcdefghijklmnopqrstuvwxyz"
    return near | {a + b for a, b in zip(letters, letters[1:])} | {b + a for a, b in zip(letters, letters[1:])}


_NEAR = _neighbours()


def _tries(character: str) -> float:
    """Cost of trying out one character: the size of its own kind."""
    if character.isascii():
        return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)
    return 2.0


def _capitals(word: str) -> float:
    """Cost of the places of capital letters: none, the first letter only, or any."""
    if word == word.lower():
        return 0.0
    return log10(2) if word[1:] == word[1:].lower() else len(word) * log10(2)


def segments(value: str, ranks: Mapping[str, int], longest_word: int) -> Iterator[tuple[int, int, float]]:
    """``(start, end, cost)`` of everything that a part of ``value`` can be guessed as, by start."""
    plain = "".join(c.lower() if c.isascii() else c for c in value)
    read = plain.translate(_LOOKALIKES)
    n = len(value)
    walk_end, walk = n, [n] * n  # where the walk through each position ends
    for i in range(n - 2, -1, -1):
        walk_end = walk_end if plain[i:i + 2] in _NEAR else i + 1
        walk[i] = walk_end
    copied = [[0] * (n + 1) for _ in range(_LONGEST_PERIOD + 1)]  # characters from here on that repeat those a period before
    for period in range(1, _LONGEST_PERIOD + 1):
        for i in range(n - 1, period - 1, -1):
            copied[period][i] = copied[period][i + 1] + 1 if plain[i] == plain[i - period] else 0
    for i in range(n):
        yield i, i + 1, _tries(value[i])
        for j in range(i + _WORD_LENGTHS[0], min(n, i + longest_word) + 1):
            if rank := ranks.get(plain[i:j]):
                yield i, j, log10(rank) + _capitals(value[i:j])
            elif rank := ranks.get(read[i:j]):
                yield i, j, log10(rank) + _capitals(value[i:j]) + log10(4)
        if date := _DATE.match(value, i):
            yield i, date.end(), log10(150) if date.end() == i + 4 else log10(150 * 365 * 4)
        for period in range(1, _LONGEST_PERIOD + 1):
            if times := copied[period][i] // period:
                yield i, i + times * period, log10(_LONGEST_PERIOD * (times + 1))
        if walk[i] - i >= 3:
            yield i, walk[i], log10(len(_NEAR)) + (walk[i] - i - 2) * log10(2)


def guess_cost(value: str, ranks: Mapping[str, int], longest_word: int) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs."""
    best = [0.0] + [float("inf")] * len(value)
    for start, end, cost in segments(value, ranks, longest_word):
        best[end] = min(best[end], best[start] + cost)
    return best[-1]


def word_ranks(docs: DataFrame, text_col: str = "text", most_words: int = 20_000) -> dict[str, int]:
    """Rank by frequency, from 1, of the commonest words of 3 to 30 letters."""
    words = (docs.select(F.explode(letter_runs(F.col(text_col).cast("string"))).alias("word"))
             .where(F.length("word").between(*_WORD_LENGTHS)))
    ranked = global_rank(words.groupBy("word").count(), [F.desc("count"), F.asc("word")])
    return {row["word"]: row["rank"] for row in ranked.where(F.col("rank") <= most_words).collect()}


def find_secrets(text: str, cost, least_cost: float) -> list[dict]:
    """The spans of one text, by start and then in the order of ``KINDS``."""
    found = []
    lowered = text.lower()
    hinted = any(hint in lowered for hint in _HINTS)
    if hinted:
        found += [("assign", m.start(), m.end(), m[2]) for m in _NAMED.finditer(text) if len(m[2]) >= 8]
    found += [(kind, m.start(), m.end(), m[0]) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    spans = [(start, KINDS.index(kind), end, cost(value)) for kind, start, end, value in found]
    if hinted:
        for match in _CONTEXT.finditer(text):
            value = match[1].rstrip(".,;:!?)]}")
            start, end = match.start(1), match.start(1) + len(value)
            if all(end <= s or e <= start for _, s, e, _ in found) and (guesses := cost(value)) >= least_cost:
                spans.append((start, KINDS.index("guess"), end, guesses))
    return [{"kind": KINDS[kind], "start": start, "end": end, "guesses": guesses} for start, kind, end, guesses in sorted(spans)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_cost: float = 10.0,
                 most_words: int = 20_000) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of ``(kind, start, end, guesses)``.

    Kinds are ``assign`` (a credential's name and its value), ``access`` (cloud access key ids), ``hex``
    (32 digits or more) and ``guess``: another value in a credential's place that needs at least
    ``10 ** least_cost`` guesses. ``guesses`` is the decimal logarithm for the span's value.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text_col, most_words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.value
        longest = max(map(len, known), default=0)
        cost = lru_cache(10_000)(lambda value: guess_cost(value, known, longest))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())]))
        for batch in batches:
            spans = [find_secrets(text.as_py() or "", cost, least_cost) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(scan, f"id {id_type}, spans array<struct<kind: string, start: long, end: long, guesses: double>>")
            .withColumnRenamed("id", id_col))
