"""Plans that change the ledger or clean the inputs before attributing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.operators import quality
from adpath.operators import reports as report_ops
from adpath.operators.ledger import merge_purchases
from adpath.plans import pipeline
from adpath.plans.storage import materialize, new_table_path, write_table
from adpath.sources.feed import ingest_purchase_feed, quarantine_purchase_feed, type_purchase_feed
from adpath.sources.tables import load_clickstream, load_purchase_feed, load_purchases


def purchase_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed typed by the purchases schema (bad fields NULL) and its quarantine; returns the typed table."""
    typed, quarantine = new_table_path(spark, "typed-feed"), new_table_path(spark, "feed-quarantine")
    ingest_purchase_feed(load_purchase_feed(spark, data_dir), typed, quarantine)
    return spark.read.parquet(typed)


def purchase_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows with a non-empty field that failed to type."""
    return quarantine_purchase_feed(load_purchase_feed(spark, data_dir))


def purchase_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger brought up to date with the typed feed, one current row per purchase; returns the table."""
    delivery = type_purchase_feed(load_purchase_feed(spark, data_dir))
    merged = merge_purchases(load_purchases(spark, data_dir), delivery)
    return write_table(merged, new_table_path(spark, "merged-ledger"))


def feed_inclusive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases ledger plus the typed feed, without rows lacking an id."""
    return (
        load_purchases(spark, data_dir)
        .unionByName(type_purchase_feed(load_purchase_feed(spark, data_dir)))
        .where(F.col("purchaseId").isNotNull())
    )


def feed_inclusive_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten campaigns by confirmed revenue with the typed feed added to the ledger."""
    return report_ops.top_campaigns(
        pipeline.revenue_pairs(load_clickstream(spark, data_dir), feed_inclusive_ledger(spark, data_dir))
    )


def clean_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both project reports over inputs without exact repeated rows, joined on campaign.

    The campaign-by-channel summary both reports read is materialized first
    (one row per campaign and channel), so the pipeline runs once. Copies of
    an event are identical, so they are dropped inside the session-row
    grouping instead of by a separate shuffle of all events on their id.
    """
    summary = materialize(
        pipeline.report_summary(
            load_clickstream(spark, data_dir),
            quality.dedup_purchases(load_purchases(spark, data_dir)),
            distinct_events=True,
        )
    )
    return report_ops.joined_reports(
        report_ops.top_campaigns_from_summary(summary), report_ops.top_channels(summary)
    )
