"""The revenue and channel reports over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from adpath.operators import reports as report_ops
from adpath.plans import pipeline
from adpath.sources.tables import load_clickstream


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue of every campaign."""
    return report_ops.campaign_revenue(pipeline.load_revenue_pairs(spark, data_dir))


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten campaigns with the most confirmed revenue, highest first."""
    return report_ops.top_campaigns(pipeline.load_revenue_pairs(spark, data_dir))


def channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per campaign and channel.

    Every open starts one session, so the opening events hold all that is
    counted: neither the session window nor the ledger join is needed.
    """
    return report_ops.channel_sessions(pipeline.opened_sessions(load_clickstream(spark, data_dir)))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every campaign, the channel bringing it the most distinct sessions."""
    return report_ops.top_channels(channel_sessions(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue and order count per channel."""
    return report_ops.revenue_by_channel(pipeline.load_revenue_pairs(spark, data_dir))


def campaign_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per campaign and channel."""
    return report_ops.campaign_channel_revenue(pipeline.load_revenue_pairs(spark, data_dir))


def campaign_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's share of all confirmed revenue."""
    return report_ops.campaign_revenue_share(pipeline.load_revenue_pairs(spark, data_dir))


def campaign_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue rank of every campaign."""
    return report_ops.campaign_revenue_rank(pipeline.load_revenue_pairs(spark, data_dir))


def campaign_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per campaign and channel with subtotals and a grand total."""
    return report_ops.campaign_channel_rollup(pipeline.load_revenue_pairs(spark, data_dir))


def top_channel_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every campaign, the channel bringing it the most confirmed revenue."""
    return report_ops.top_channel_by_revenue(campaign_channel_revenue(spark, data_dir))


def top_campaigns_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three campaigns with the most confirmed revenue within each channel."""
    return report_ops.top_campaigns_per_channel(campaign_channel_revenue(spark, data_dir))
