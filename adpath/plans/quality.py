"""Data-quality checks over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.functions.payload import attribute_map, map_entries

from adpath.operators import events as event_ops
from adpath.operators import quality
from adpath.operators import reports as report_ops
from adpath.plans import pipeline, steps
from adpath.plans.storage import new_table_path, write_table
from adpath.sources.tables import load_clickstream, load_purchases


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream events delivered more than once."""
    return quality.duplicate_event_rows(load_clickstream(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream with one row per event id."""
    return write_table(quality.dedup_events(load_clickstream(spark, data_dir)), new_table_path(spark, "app_events"))


def dedup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger without exact repeated rows."""
    return write_table(quality.dedup_purchases(load_purchases(spark, data_dir)), new_table_path(spark, "purchases"))


def purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids that occur in the ledger with differing rows."""
    return quality.purchase_corrections(load_purchases(spark, data_dir))


def dangling_purchase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids named by events but absent from the ledger."""
    return quality.dangling_purchase_ids(steps.extract_attributes(spark, data_dir), load_purchases(spark, data_dir))


def unreferenced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows no purchase event names."""
    return quality.unreferenced_purchases(load_purchases(spark, data_dir), steps.extract_attributes(spark, data_dir))


def repeated_purchase_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids named by more than one purchase event row."""
    return quality.repeated_purchase_references(steps.extract_attributes(spark, data_dir))


def attribute_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events whose non-empty payload has no attribute map."""
    return event_ops.attribute_parse_failures(load_clickstream(spark, data_dir))


def half_attributed_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens whose attribute map lacks the campaign or the channel."""
    kept = event_ops.filter_event_types(load_clickstream(spark, data_dir))
    parsed = event_ops.with_attribute_map(kept).transform(
        lambda df: df.select(
            *event_ops.EVENT_COLUMNS,
            "attributeMap",
            *[df["attributeMap"].getItem(k).alias(n) for k, n in event_ops.ATTRIBUTE_COLUMNS],
        )
    )
    return quality.half_attributed_opens(parsed)


def orphan_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events before any open of their user."""
    return quality.orphan_purchase_events(steps.assign_sessions(spark, data_dir))


def event_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, missing payloads and kept flag per raw event type."""
    return quality.event_type_profile(load_clickstream(spark, data_dir))


def attribute_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payload keys occur on which event types."""
    parsed = load_clickstream(spark, data_dir).select("eventType", attribute_map(F.col("attributes")).alias("_attributes"))
    keyed = parsed.select("eventType", F.inline(map_entries(F.col("_attributes"))))
    return quality.attribute_key_profile(keyed)


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active users by clickstream rows."""
    return quality.top_users_by_events(load_clickstream(spark, data_dir))


def purchase_time_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between each purchase event and its ledger billing time."""
    return quality.purchase_time_skew(steps.extract_attributes(spark, data_dir), load_purchases(spark, data_dir))


def campaigns_without_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns that open sessions but earn no confirmed revenue."""
    revenue = report_ops.campaign_revenue(pipeline.load_revenue_pairs(spark, data_dir))
    return quality.campaigns_without_revenue(steps.extract_attributes(spark, data_dir), revenue)
