"""Stream jobs fed by captured text alone: hashtag counts and topic scores of plain text lines.

The capture job writes the text of selected tweets as newline-delimited files. This stage reads only
those files, as a stream: files that land later are counted in later batches, and a job started again
on the same folders goes on from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators.sentiment import Lexicon
from murmur.streaming.hashtags import running_totals, start_running_hashtag_counts
from murmur.streaming.sources import line_stream
from murmur.streaming.topics import start_topic_sentiment

ALL_THERE_IS = {"availableNow": True}
FILES_PER_BATCH = 64


def count_captured_lines(spark: SparkSession, folder: str, topic_tags: DataFrame, lexicon: Lexicon, out: str,
                         trigger: dict | None = None) -> DataFrame:
    """Count hashtags and score topics in the text files of ``folder``; returns ``(tag, n)`` so far.

    ``out/tags`` and ``out/topics`` hold the running results and the checkpoints. By default the
    job ends when all files there are have been read.
    """
    def lines() -> DataFrame:
        return line_stream(spark, folder, FILES_PER_BATCH)

    trigger = trigger or ALL_THERE_IS
    queries = [
        start_running_hashtag_counts(lines(), f"{out}/tags", f"{out}/tags/_checkpoint", trigger),
        start_topic_sentiment(lines(), topic_tags, lexicon, f"{out}/topics", f"{out}/topics/_checkpoint", trigger)]
    for query in queries:
        query.awaitTermination()
    return running_totals(spark, f"{out}/tags")
