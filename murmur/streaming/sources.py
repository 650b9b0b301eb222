"""Stream sources: raw tweet messages landing as files, or text lines from a socket or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.sources.tables import TWEET_MESSAGES


def message_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw ``(tweet_id, received_at, payload)`` messages from Parquet files landing in a folder.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch; the offsets of the
    files already taken live in the query's checkpoint, so a restart resumes after them.
    """
    return (spark.readStream.schema(TWEET_MESSAGES)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines ``value`` from a TCP socket; it cannot replay, so it is for live use only."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Text lines ``value`` from files landing in a folder (a replayable line feed)."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(folder)
