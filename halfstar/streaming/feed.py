"""Streaming file sources and exactly-once processing of rating feed events."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.operators.events import complete_events
from halfstar.runtime.scratch import checkpoint
from halfstar.runtime.session import STATE_STORE_SETTING
from halfstar.sources import schemas
from halfstar.sources.outputs import Output

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 4 << 30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger and watermark settings for a streaming query.

    `every` is the trigger interval, such as '1 minute'. If unset, the query processes all
    available data and stops.

    `horizon` is the watermark delay, such as '30 days'. It bounds the deduplication state, but an
    event whose first arrival lags the newest event by more than this delay is dropped. If unset,
    every event id is kept in state and results are independent of delivery order.
    """

    every: str | None = None
    horizon: str | None = None

    def writer(self, df: DataFrame, output: str) -> DataStreamWriter:
        """Return a stream writer with this trigger and a checkpoint location under `output`."""
        writer = df.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
        if self.every:
            return writer.trigger(processingTime=self.every)
        return writer.trigger(availableNow=True)


def read_event_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream events from the Parquet files in a directory or matching a glob pattern."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(schemas.FEED).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the text files in a directory into a `line` column."""
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        .text(path)
        .toDF("line")
    )


def deduplicate_events(feed: DataFrame, schedule: Schedule) -> DataFrame:
    """Drop incomplete events and deduplicate the rest by `event_id`."""
    events = _deduplicate_arrow_batches(complete_events(feed))
    if schedule.horizon is None:
        if "RocksDB" not in feed.sparkSession.conf.get(STATE_STORE_SETTING):
            log.warning(
                "Event ids pile up on the heap unless %s is RocksDB.",
                STATE_STORE_SETTING,
            )
        return events.dropDuplicates(["event_id"])
    watermarked = events.withWatermark("arrived_at", schedule.horizon)
    return watermarked.dropDuplicatesWithinWatermark(["event_id"])


def start_batch_writer(
    df: DataFrame, output: str, write_batch: Callable[..., object], schedule: Schedule
) -> StreamingQuery:
    """Call `write_batch(batch_df, batch=batch_id)` once per micro-batch of new or updated rows.

    `write_batch` must publish one version to `output`, with `batch` in its `notes`. Spark replays
    the last batch after a failure, and the recorded id shows whether it was already committed.
    """
    sink = Output(df.sparkSession, output)

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        # Consuming the whole batch commits the streaming state, so replayed batches must be read too.
        batch_df = checkpoint(batch_df)
        previous = sink.latest()
        if previous is None or previous.notes["batch"] < batch_id:
            write_batch(batch_df, batch=batch_id)

    return (
        schedule.writer(df, output)
        .outputMode("update")
        .foreachBatch(write_if_uncommitted)
        .start()
    )


def _deduplicate_arrow_batches(events: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id` within each Arrow batch.

    Streaming `dropDuplicates` does no map-side deduplication, so if the queue keeps redelivering
    one event, all of its copies would otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    return events.mapInArrow(deduplicate, events.schema)
