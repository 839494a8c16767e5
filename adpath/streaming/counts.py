"""Streaming counts and feed typing with Structured Streaming state.

Hourly opens per channel are a streaming aggregation without a watermark:
late events still count in the hour of their event time, and the state holds
one counter per hour and channel, which stays small. Each trigger rewrites the
complete count table, so a replayed batch leaves the same table.

The purchase feed is typed row by row; each micro-batch writes its typed rows
and its quarantined raw rows into partitions named after the batch, replaced
as a whole on replay, so every feed row lands exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpath.operators.events import extract_attributes, filter_event_types
from adpath.operators.insights import hourly_channel_opens
from adpath.sources.feed import FEED_COLUMNS, quarantine_purchase_feed, type_purchase_feed


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_hourly_opens_stream(
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Count app opens per UTC hour and channel; the table at ``output_dir`` holds the counts."""
    counts = hourly_channel_opens(extract_attributes(filter_event_types(events)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_hourly_opens(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select("hour", "channelId", "opens")


def start_feed_ingest_stream(
    feed: DataFrame,
    typed_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Type raw feed rows as they land; bad rows also go, raw, to the quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for frame, path in ((type_purchase_feed(batch), typed_dir), (quarantine_purchase_feed(batch), quarantine_dir)):
            (
                frame.withColumn("_batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_batch")
                .parquet(path)
            )

    writer = feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, available_now, processing_time).start()


def read_typed_feed(spark: SparkSession, typed_dir: str) -> DataFrame:
    return spark.read.parquet(typed_dir).drop("_batch")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).select(*FEED_COLUMNS)
