"""Use the library's DataFrame transforms as stages of a Spark ML ``Pipeline``.

``FunctionTransformer`` wraps any ``DataFrame -> DataFrame`` function, so cleaning and
tokenising steps can be composed with built-in stages such as ``CountVectorizer`` and ``IDF``
and fitted or applied as one pipeline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.tfidf import clean_terms


class FunctionTransformer(Transformer):
    """A pipeline stage that applies ``fn`` to its input DataFrame."""

    def __init__(self, fn: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self.fn = fn

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fn(dataset)


def terms_stage(text: str = "body", out: str = "terms") -> FunctionTransformer:
    """Stage adding the cleaned, stop-word-free terms of ``text`` as an array column."""
    return FunctionTransformer(lambda df: df.withColumn(
        out, F.coalesce(clean_terms(F.col(text)), F.array().cast("array<string>"))))
