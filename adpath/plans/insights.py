"""Session, user and revenue analyses over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.operators import approx, insights, model
from adpath.operators.attribution import confirmed_revenue_pairs
from adpath.plans import pipeline, reports, steps
from adpath.sources.tables import load_clickstream, load_purchases


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.tagged_events(load_clickstream(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per campaign reaching a purchase event, a matched and a confirmed purchase."""
    rows = pipeline.clickstream_sessions(load_clickstream(spark, data_dir))
    return insights.campaign_funnel(rows, load_purchases(spark, data_dir))


def _daily_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.load_revenue_pairs(spark, data_dir, by=("campaignId",), ledger_by=insights.purchase_day())


def campaign_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed orders, revenue and average order value per campaign."""
    return insights.campaign_order_value(pipeline.load_revenue_pairs(spark, data_dir, by=("campaignId",)))


def daily_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per campaign and UTC day of purchase."""
    return insights.daily_campaign_revenue(_daily_pairs(spark, data_dir)).drop("_exact")


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running confirmed revenue of each campaign by day."""
    daily = insights.daily_campaign_revenue(_daily_pairs(spark, data_dir))
    return insights.cumulative_daily_revenue(daily)


def hourly_channel_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """App opens per channel and UTC hour."""
    return insights.hourly_channel_opens(steps.extract_attributes(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, size and length of every session."""
    return insights.session_durations(_tagged(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, sessions, purchase events and attributed confirmed revenue."""
    clickstream = load_clickstream(spark, data_dir)
    return insights.user_activity(clickstream, pipeline.tagged_purchases(clickstream), load_purchases(spark, data_dir))


def first_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue credited to each user's first complete open's campaign."""
    tagged = pipeline.tagged_purchases(load_clickstream(spark, data_dir))
    return insights.first_touch_revenue(tagged, load_purchases(spark, data_dir))


def user_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive purchase events of each user."""
    return insights.user_purchase_gaps(load_clickstream(spark, data_dir))


def channel_session_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per campaign over one column per known channel."""
    return insights.channel_session_pivot(reports.channel_sessions(spark, data_dir))


def campaign_switching_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose complete opens come from two or more campaigns."""
    return insights.campaign_switching_users(steps.extract_attributes(spark, data_dir))


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users each pair of channels reaches in common."""
    return insights.channel_overlap(steps.extract_attributes(spark, data_dir))


def unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue split into orphan, incomplete-open and attributed parts."""
    rows = pipeline.clickstream_sessions(load_clickstream(spark, data_dir)).withColumn(
        "orphan", F.col("sessionId").isNull()
    )
    pairs = confirmed_revenue_pairs(rows, load_purchases(spark, data_dir), by=("campaignId", "orphan"))
    return insights.unattributed_revenue(pairs)


def approx_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per campaign and channel."""
    return approx.approx_channel_sessions(pipeline.opened_sessions(load_clickstream(spark, data_dir)))


def approx_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top channel per campaign from estimated session counts."""
    return approx.approx_top_channels(approx_channel_sessions(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users each campaign reaches through opens."""
    return approx.approx_campaign_reach(steps.extract_attributes(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile confirmed order value per campaign."""
    priced = pipeline.load_revenue_pairs(
        spark, data_dir, by=("campaignId",), ledger_by={"billingCost": F.col("billingCost")}
    )
    return approx.approx_cost_quantiles(priced)


def confirmation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of confirmation for every purchase id with a known outcome."""
    rows = pipeline.clickstream_sessions(load_clickstream(spark, data_dir))
    return model.confirmation_model(load_purchases(spark, data_dir), rows)
