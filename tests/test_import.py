"""CSV that other programs wrote, loaded by column name without loss."""

from pathlib import Path

import pytest
from pyspark.sql import types as T

from murmur.sources.files import typed_csv_scan
from tests.helpers import rows_of

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("at", T.TimestampType()), T.StructField("stars", T.DoubleType())])
LINES = ['stars,more,text,id,at', '4.5,x,"a ""b"", c\r\nd\ne\rf",1,2026-01-01T00:00:00.000001Z', ',,"",2,', '1e-7,,,3,',
         '0.1,y, \\ "n\\ ,4,2026-01-01 00:00:00', '5,"","\\",5,']


def _scan(spark, folder, *files):
    for i, lines in enumerate(files):
        Path(folder, f"{i}.csv").write_bytes("".join(line + "\n" for line in lines).encode())
    return typed_csv_scan(spark, folder, SCHEMA)


def test_values_are_bound_by_name_and_unchanged(spark, tmp_dir):
    rows = sorted(rows_of(_scan(spark, tmp_dir, LINES, LINES[:1] + LINES[2:3]).selectExpr("id", "text", "unix_micros(at)", "stars")))
    start = 1767225600000000
    assert rows == [(1, 'a "b", c\r\nd\ne\rf', start + 1, 4.5), (2, "", None, None), (2, "", None, None), (3, None, None, 1e-7),
                    (4, ' \\ "n\\ ', start, 0.1), (5, "\\", None, 5.0)]


@pytest.mark.parametrize("files", [
    [["id,text,at", "1,a,"]],  # a column is missing
    [["id,text,at,stars", "1,a,,"], ["text,id,at,stars", "7,2,,"]],  # the headers differ
    [["id,text,at,stars", "one,a,,"]]], ids=["missing", "order", "type"])
def test_what_does_not_fit_is_an_error(spark, tmp_dir, files):
    with pytest.raises(Exception):
        rows_of(_scan(spark, tmp_dir, *files))
