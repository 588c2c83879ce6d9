"""Helpers for starting streaming queries.

Every job takes `every`: a trigger interval such as `"1 minute"` to run until stopped, or None to process all
available data and then stop. In both modes, a restart resumes from the checkpoint in the lake directory and
replays any interrupted batch with the same rows and batch ID.
"""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.config import Settings
from tickline.operators.events import EVENT_ORDER
from tickline.operators.feed import filter_valid_messages
from tickline.sources.append_table import PERIOD, AppendTable
from tickline.sources.lake import PARQUET

BatchHandler = Callable[[DataFrame, int], None]

# State never expires without watermarks, so store it on disk, not on the heap. Session config takes precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Wide rows and their events take 10-100x their on-disk size in memory, so keep input partitions small.
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

_QUERY_START_LOCK = threading.Lock()


def on_batches(
    stream: DataFrame,
    handler: BatchHandler,
    name: str,
    settings: Settings,
    every: str | None,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. `default_conf` applies to options unset in the session."""
    conf, default_conf = stream.sparkSession.conf, {
        **STATE_STORE_DEFAULTS,
        **(default_conf or {}),
    }
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    writer = writer.option(
        "checkpointLocation", settings.lake_path(f"_streams/{name}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the defaults can be unset afterwards.
    with _QUERY_START_LOCK:
        missing_conf = {
            key: value
            for key, value in default_conf.items()
            if conf.get(key, None) is None
        }
        try:
            for key, value in missing_conf.items():
                conf.set(key, value)
            return writer.start()
        finally:
            for key in missing_conf:
                conf.unset(key)


def on_changes(
    aggregate: DataFrame,
    handler: BatchHandler,
    name: str,
    settings: Settings,
    every: str | None,
) -> StreamingQuery:
    """Call `handler` with the rows of a streaming aggregate that changed in each micro-batch."""
    changes_path = settings.lake_path(f"_streams/{name}/changes")

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        # Materializing the rows updates the state once, whether the handler reads them repeatedly or not at all.
        # Adaptive query execution is disabled in the stream's session, so read them back in the caller's session.
        PARQUET.write(changes, changes_path)
        handler(
            PARQUET.read(aggregate.sparkSession, changes_path, changes.schema), batch_id
        )

    return on_batches(aggregate, process_batch, name, settings, every)


def on_new_events(
    feed: DataFrame,
    handler: BatchHandler,
    name: str,
    settings: Settings,
    every: str | None,
) -> StreamingQuery:
    """Deduplicate the feed's valid events and pass each to `handler` in exactly one micro-batch."""
    period = settings.period(F.col("tick")).alias(PERIOD)
    events = filter_valid_messages(feed).select("event_id", "id", *EVENT_ORDER, period)
    seen_events = AppendTable(
        feed.sparkSession, settings.lake_path(f"_streams/{name}/events"), "event_id"
    )
    return on_batches(
        events,
        lambda batch_df, batch_id: handler(
            seen_events.add_new(batch_df, batch_id), batch_id
        ),
        name,
        settings,
        every,
    )
