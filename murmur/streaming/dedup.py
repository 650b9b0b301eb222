"""Forward each tweet once from a feed that redelivers messages.

Ids are dealt into a fixed number of groups, and the keyed state of a group remembers which of its ids
were forwarded, eight bytes each; so a batch costs one call per group and not one per tweet. Within one
micro-batch the earliest delivery of a new id is the one forwarded (ties by payload), so the result does
not depend on how a batch's rows are ordered. Output goes to a file sink, which with the checkpoint gives
exactly-once appends across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "tweet_id long, received_at timestamp, payload string"
STATE_SCHEMA = "forwarded binary"
GROUPS = 1024  # part of the state: a checkpoint goes on with the number that it began with


def _first_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    forwarded = np.frombuffer(state.get[0], np.int64) if state.exists else np.zeros(0, np.int64)
    new = []
    for rows in batches:
        ids = rows["tweet_id"].fillna(0).astype(np.int64)  # messages without an id have a group of their own
        new.append(rows.assign(id=ids)[~np.isin(ids, forwarded)])
    rows = pd.concat(new) if new else pd.DataFrame()
    if len(rows):
        rows = rows.sort_values(["received_at", "payload"], kind="stable").drop_duplicates("id")
        state.update((np.append(forwarded, rows["id"]).tobytes(),))
        yield rows[["tweet_id", "received_at", "payload"]]


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Streaming first arrival of every tweet id, all later deliveries dropped."""
    group = F.when(F.col("tweet_id").isNotNull(), F.pmod(F.xxhash64("tweet_id"), F.lit(GROUPS))).otherwise(-1)
    return messages.withColumn("group", group).groupBy("group").applyInPandasWithState(
        _first_arrivals, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_tweet_dedup(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each first arrival to the Parquet table at ``out``."""
    return (first_arrivals(messages).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).option("path", out)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())
