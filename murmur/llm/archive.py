"""Content-addressed WARC archive: payload bytes stored once, record headers kept apart.

An archive is a folder of two Parquet tables. ``payloads`` holds every distinct payload once under
its SHA-256; ``records`` holds the exact header text of every WARC record and the digest of its
payload. Reading joins the two and checks each stored payload against its digest, so a damaged
payload raises an error instead of being returned.

Defined cases: a null payload is archived as an empty one; repeated rows each get their own record;
records without an id are written with an empty one and read back as null; a table without rows
gives an archive without records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """One header line; a null value leaves the line out, line breaks in it are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), safe)


def _urn(record: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record.cast("string"), F.lit("")), F.lit(">"))


def write_archive(records: DataFrame, path: str, id_col: str, url_col: str, payload_col: str,
                  min_shared_bytes: int = 100, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``records`` to a new archive at ``path``.

    Of the records with equal payloads of at least ``min_shared_bytes``, the one with the smallest
    id is a ``response`` and the others are ``revisit`` records that refer to it. Shorter payloads
    are always ``response`` records.
    """
    payload = F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8")
    rows = records.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))

    # Equal payloads meet in each task first, so a payload that fills a third of the table is
    # shuffled once per task.
    (rows.select("digest", "payload").dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))

    light = rows.select("id", "url", "digest", F.length("payload").alias("bytes"),
                        F.monotonically_increasing_id().alias("row"))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = light.where(F.col("bytes") >= min_shared_bytes).groupBy("digest").agg(F.min(order).alias("first"))
    named = light.join(first, "digest", "left")
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    header = F.concat_ws(
        _END, F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _urn(F.col("id"))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, _line("WARC-Profile", F.lit(_PROFILE))),
        F.when(revisit, _line("WARC-Refers-To", _urn(F.col("first.id")))),
        _line("Content-Type", F.lit("text/html; charset=UTF-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))))
    named.select(header.alias("header"), "digest").write.option("compression", "zstd").parquet(f"{path}/records")


def header_field(name: str) -> Column:
    """The value of one header line, null where the header has no such line."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(F.contains(F.col("header"), F.lit(f"\r\n{name}: ")), found)


def _urn_id(value: Column) -> Column:
    return F.nullif(F.regexp_extract(value, "<urn:record:(.*)>", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its full payload, also for revisits.

    Returns ``record_id, url, record_type, refers_to, payload_bytes, payload_digest, payload,
    record``; ``record`` is the original WARC record. Columns that are not selected cost nothing:
    without ``payload`` and ``record`` only digests and lengths are joined.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    actual = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "digest"))
    store = payloads.select("digest", "payload", F.length("payload").cast("bigint").alias("payload_bytes"),
                            F.when(actual == F.col("digest"), actual).otherwise(damaged).alias("payload_digest"))
    full = spark.read.parquet(f"{path}/records").join(store, "digest")
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    record = F.concat(F.encode(F.concat("header", F.lit(_END * 2)), "UTF-8"), body,
                      F.encode(F.lit(_END * 2), "UTF-8"))
    return full.select(_urn_id(header_field("WARC-Record-ID")).alias("record_id"),
                       header_field("WARC-Target-URI").alias("url"),
                       header_field("WARC-Type").alias("record_type"),
                       _urn_id(header_field("WARC-Refers-To")).alias("refers_to"),
                       "payload_bytes", "payload_digest", "payload", record.alias("record"))
