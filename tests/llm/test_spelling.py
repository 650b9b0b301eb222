"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from murmur.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(words, min_length, min_count):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def _vocabulary():
    rng = random.Random(8)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(500)]
    words += ["x" * 700, "x" * 701, "x" * 350 + "y" + "x" * 350, "x" * 699 + "y"]
    words += ["commonbeginning" + c + d for c in "abcdefgh" for d in "abcdefgh"]
    words += [c + d + "commonending" for c in "abcdefgh" for d in "abcdefgh"]
    return [w for w in words for _ in range(int(1 / (rng.random() + 0.02)))] + [None]


def test_pairs_of_a_small_vocabulary():
    words = sorted({w for w in _vocabulary() if w})
    found = [frozenset(pair) for pair in spelling.one_edit_pairs(words)]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset((a, b)) for a in words for b in words if a < b and _near(a, b)}


@pytest.mark.parametrize("largest_part", [20_000, 5])
def test_near_words_however_parts_are_split(spark, largest_part):
    n = Counter(w for w in _vocabulary() if w)
    found = spelling.near_words(spark.createDataFrame(list(n.items()), "word string, n long"), largest_part, 200)
    expected = {}
    for a in n:
        near = [b for b in n if _near(a, b)]
        if near:
            top = min(near, key=lambda x: (-n[x], x))
            expected[a] = (len(near), n[top], top)
    assert {r.word: (r.n_near, r.near_n, r.near) for r in found.collect()} == expected


def test_variants_and_their_roots(spark):
    words = _vocabulary()
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    found = spelling.spelling_variants(df, min_length=3, min_count=2)
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect()) == _expected(words, 3, 2)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_letter_runs_lower_only_ascii(spark):
    df = spark.createDataFrame([("Été d'HIVER×x 42 naïVEœ",), ("",), (None,)], "text string")
    runs = [r[0] for r in df.select(spelling.letter_runs(F.col("text"))).collect()]
    assert runs == [["Été", "d", "hiver×x", "naïve"], [], None]
