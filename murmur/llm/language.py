"""Language identification by the nearest TF-IDF centroid.

A text becomes a vector of hashed letter trigrams, weighted by inverse document frequency and
normalised. Every language is described by several centroids, found by spherical k-means, as texts
of one language come in different styles. A text gets the language of the centroid with the largest
cosine; a text that is too far from every centroid is rejected.

The centroids are fitted on a sample of about ``sample_per_language`` labelled texts of each
language, picked by a hash of the id. Classification covers every text in full.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and rejected; languages
with few texts get fewer centroids; without labelled texts every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 4096


def _letter_codes() -> np.ndarray:
    """Byte to code: ASCII letters without case, bytes of other letters as they are, else 0."""
    codes = np.zeros(256, np.uint32)
    codes[128:] = np.arange(128, 256)
    for low, up in zip(range(97, 123), range(65, 91), strict=True):
        codes[low] = codes[up] = low
    return codes


_CODES = _letter_codes()


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed trigrams of a whole text; the text's edges count as spaces."""
    code = _CODES[np.frombuffer(f" {text} ".encode(), np.uint8)]
    code = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
    code = code[code != 0]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)


@dataclass
class Centroids:
    """The fitted model: small and of fixed size per language."""

    languages: list[str]  # of each centroid
    matrix: np.ndarray
    idf: np.ndarray

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.idf)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from the row nearest the mean and then the farthest rows."""
    centres = rows[[np.argmax(rows @ rows.mean(axis=0))]]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        near = np.argmax(rows @ centres.T, axis=1)
        centres = unit_rows(np.stack([rows[near == c].mean(axis=0) if (near == c).any() else centres[c]
                                      for c in range(len(centres))]))
    return centres


def fit_centroids(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 3, sample_per_language: int = 500) -> Centroids:
    """Fit on ``labelled`` rows that have a text and a language."""
    rows = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.where(F.col(lang_col).isNotNull())
             .groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return Centroids([], np.zeros((0, FEATURES)), np.ones(FEATURES))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    drawn = F.xxhash64(F.col(id_col), F.lit("fit")).bitwiseAND(F.lit(2**52 - 1)) / 2.0**52
    sample = rows.where(drawn < share[F.col(lang_col)])

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [
                trigram_counts(t).astype(np.uint32).tobytes() for t in batch["text"]]})

    got = sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .mapInPandas(features, "lang string, counts binary").collect()
    if not got:
        return Centroids([], np.zeros((0, FEATURES)), np.ones(FEATURES))
    got.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.stack([np.frombuffer(r["counts"], np.uint32) for r in got]).astype(np.float64)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = Centroids([], np.zeros((0, FEATURES)), idf)
    langs, vectors, centres = np.array([r["lang"] for r in got]), model.weigh(counts), []
    for lang in sorted(set(langs)):
        own = cluster(vectors[langs == lang], per_language)
        centres.append(own)
        model.languages += [lang] * len(own)
    model.matrix = np.vstack(centres)
    return model


def identify_languages(docs: DataFrame, model: Centroids, text_col: str = "text", least_cosine: float = 0.05) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` added."""
    names = np.array([*model.languages, "und"], dtype=object)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        known = np.flatnonzero(texts.notna().to_numpy()) if len(names) > 1 else np.zeros(0, int)
        for part in np.array_split(known, len(known) // 256 + 1):
            if len(part):
                cosine = model.weigh(np.stack([trigram_counts(t) for t in texts.iloc[part]])) @ model.matrix.T
                best[part], score[part] = cosine.argmax(axis=1), cosine.max(axis=1)
        return pd.DataFrame({"lang": names[best], "score": np.clip(score, 0, 1)})

    text = F.col(text_col).cast("string")
    found = docs.withColumn("_found", nearest(F.when(text.rlike(r"\p{L}"), text)))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], F.col("_found.lang").alias("lang_pred"),
                        F.col("_found.score").alias("score"),
                        ((F.col("_found.lang") == "und") | (F.col("_found.score") < least_cosine)).alias("rejected"))


def held_out(id_value: Column, parts: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its id as text is a multiple of ``parts``."""
    return F.crc32(F.coalesce(id_value.cast("string"), F.lit("")).cast("binary")) % parts == 0
