"""Readers and writers for the plain file formats the jobs exchange.

Text outputs are written with a global sort on the key (range partitioning), so the part files
are in key order and can be concatenated; they are always written with overwrite semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stands for null while CSV is parsed; anything that texts can hold would turn an equal text into null.
NEVER_IN_TEXT = "\ufdd0null\ufdd0"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             columns: Sequence[str] | None = None, multi_line: bool = False) -> DataFrame:
    """CSV with a header, doubled-quote dialect; all or the named columns.

    ``multi_line`` reads quoted newlines but stops Spark from splitting a file.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def typed_csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header, read without loss into the columns of ``schema``, which are bound by name.

    An empty field is null and ``""`` an empty text; line breaks, white space and backslashes stay as they
    are. A missing column, files whose headers differ and values that don't fit their type are errors.
    Quoted line breaks keep a file in one task, so large exports should come in many files.
    """
    text = (spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').option("multiLine", True)
            .option("nullValue", NEVER_IN_TEXT).option("emptyValue", "").csv(path))
    if missing := set(schema.names) - set(text.columns):
        raise ValueError(f"no column {', '.join(sorted(missing))} in {path}")
    return text.select(*[F.col(f"`{field.name}`").cast(field.dataType).alias(field.name) for field in schema.fields])


def csv_positional_scan(spark: SparkSession, path: str, positions: dict[str, int],
                        multi_line: bool = False) -> DataFrame:
    """Header-less CSV read as strings; fields picked by 0-based position and named."""
    df = (spark.read.option("header", False).option("escape", '"')
          .option("multiLine", multi_line).csv(path))
    return df.select(*[F.col(f"_c{pos}").alias(name) for name, pos in positions.items()])


def edge_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines `u1 u2` as ``(src, dst)`` strings."""
    parts = F.split(F.col("value"), " ", 2)
    return spark.read.text(path).select(parts[0].alias("src"), parts[1].alias("dst"))


def kv_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines split at the first tab into ``(key, value)``."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts[0].alias("key"), parts[1].alias("value"))


def jsonl_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON object per line, read with a declared schema."""
    return spark.read.schema(schema).json(path)


def delimited_lines(*cols: Column | str, sep: str = "\t") -> Column:
    """One output line from several columns."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def sorted_text_sink(df: DataFrame, path: str, line: Column, order: Sequence[Column | str]) -> None:
    """Overwrite ``path`` with one text line per row, globally sorted by ``order``."""
    (df.orderBy(*order).select(line.alias("value"))
       .write.mode("overwrite").text(path))


def kv_text_sink(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str],
                 key_sep: str = " ", sep: str = "\t") -> None:
    """Key-sorted `key<TAB>value` lines; key parts joined by ``key_sep``."""
    line = F.concat_ws(sep, F.concat_ws(key_sep, *keys), *values)
    sorted_text_sink(df, path, line, keys)


def edge_list_sink(edges: DataFrame, path: str) -> None:
    """Overwrite a file of `src dst` lines."""
    edges.select(F.concat_ws(" ", "src", "dst").alias("value")).write.mode("overwrite").text(path)


def single_text_file_sink(df: DataFrame, path: str, line: str, order: str) -> None:
    """Write a small, bounded report as one text file ordered by ``order``."""
    (df.repartition(1).sortWithinPartitions(order).select(F.col(line).alias("value"))
       .write.mode("overwrite").text(path))


def table_name_for(input_path: str) -> str:
    """Catalog table name derived from an input file: its base name, less `-` and `_`."""
    base = input_path.rstrip("/").rsplit("/", 1)[-1]
    base = base.split(".", 1)[0]
    return base.replace("-", "").replace("_", "")


def table_sink(df: DataFrame, table: str, path: str | None = None) -> None:
    """Overwrite a catalog table, optionally stored at an explicit location."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
