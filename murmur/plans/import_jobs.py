"""Loading CSV exports into the typed tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.business import value_counts_profile
from murmur.sources.files import typed_csv_scan
from murmur.sources.tables import SCHEMAS, table_path

EXPORTED = ("businesses", "reviewers", "tips", "checkin_hours")


def import_csv_exports(spark: SparkSession, exports: str, output: str, names: Sequence[str] = EXPORTED) -> DataFrame:
    """Load the exports ``exports/<name>`` and report ``(dataset, column_name, row_count, non_null, distinct_values)``.

    Each table replaces ``output/<name>.parquet``, so ``output`` can be the data folder of any job.
    """
    reports = []
    for name in names:
        typed_csv_scan(spark, f"{exports}/{name}", SCHEMAS[name]).write.mode("overwrite").parquet(table_path(output, name))
        loaded = spark.read.schema(SCHEMAS[name]).parquet(table_path(output, name))
        reports.append(value_counts_profile(loaded).select(F.lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, reports)
