"""Streaming sources: folders of files that grow as deliveries land."""

from pyspark.sql import DataFrame, SparkSession

from adpath.sources.schemas import CLICKSTREAM_SCHEMA, PURCHASE_FEED_SCHEMA


def clickstream_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clickstream Parquet files landing in ``folder``, read as a stream."""
    reader = spark.readStream.schema(CLICKSTREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def purchase_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw purchase feed Parquet files (text fields) landing in ``folder``, read as a stream."""
    reader = spark.readStream.schema(PURCHASE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
