"""Each pipeline step over a data folder, for inspection and testing.

Every function takes ``(spark, data_dir)`` and returns the step's output
over the folder's whole tables.
"""

from pyspark.sql import DataFrame, SparkSession

from adpath.operators import attribution as attribution_ops
from adpath.operators import events as event_ops
from adpath.operators import sessions as session_ops
from adpath.plans import pipeline
from adpath.sources.tables import load_clickstream


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream rows of the three event types the attribution uses."""
    return event_ops.filter_event_types(load_clickstream(spark, data_dir))


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its payload's curly double quotes repaired, as ``attrs``."""
    return event_ops.normalize_quotes(load_clickstream(spark, data_dir))


def unwrap_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's repaired payload with one brace layer removed."""
    return event_ops.unwrap_payload(load_clickstream(spark, data_dir))


def parse_attribute_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value rows of every event's attribute map."""
    return event_ops.parse_attribute_map(load_clickstream(spark, data_dir))


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events with campaign, channel and purchase ids lifted from the payload."""
    return event_ops.extract_attributes(filter_event_types(spark, data_dir))


def assign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events with the id of the session they belong to."""
    return session_ops.assign_sessions(extract_attributes(spark, data_dir))


def summarize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with its campaign, channel and sorted purchase ids."""
    tagged = pipeline.tagged_events(load_clickstream(spark, data_dir))
    return session_ops.summarize_sessions(tagged)


def clickstream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session purchase (or per purchase-less session)."""
    return pipeline.clickstream_sessions(load_clickstream(spark, data_dir))


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows matched with the purchases ledger."""
    return pipeline.load_attribution(spark, data_dir)


def confirmed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution rows of confirmed purchases."""
    return attribution_ops.confirmed_purchases(pipeline.load_attribution(spark, data_dir))


