"""Steering campaigns: billing of channels, customer scores, alerts and forecasts over a data folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from adpath.operators import conversions, customers, traffic
from adpath.operators.ledger import merge_purchases
from adpath.plans import insights, pipeline, steps
from adpath.plans.storage import shared_path
from adpath.sources.feed import type_purchase_feed
from adpath.sources.tables import load_clickstream, load_purchase_feed, load_purchases

# The time that the tables cover; the end is the first moment after it.
FIRST_DAY = datetime.date(2025, 10, 1)
LAST_DAY = datetime.date(2025, 11, 30)
END = datetime.datetime(2025, 12, 1, tzinfo=datetime.timezone.utc)
# Two weeks of history come before the first day that can raise an alert.
FIRST_ALERT_DAY = FIRST_DAY + datetime.timedelta(traffic.USUAL_DAYS)
FORECAST_START = datetime.date(2025, 11, 17)


def _current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_purchases(load_purchases(spark, data_dir), type_purchase_feed(load_purchase_feed(spark, data_dir)))


def channel_conversion_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the confirmed purchases of each channel to a folder of its own, replacing the earlier export; returns the new one."""
    tagged = pipeline.tagged_purchases(load_clickstream(spark, data_dir))
    folder = shared_path(spark, "channel-conversions")
    version = conversions.export_by_channel(conversions.channel_conversions(tagged, _current_ledger(spark, data_dir)), folder)
    return conversions.read_export(spark, folder, version)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paying user's last purchase, number of purchases and revenue, each scored 1 to 5."""
    return customers.customer_scores(steps.extract_attributes(spark, data_dir), _current_ledger(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days users of each campaign take to buy first, those who still wait included."""
    return customers.time_to_first_purchase(steps.extract_attributes(spark, data_dir), END)


def campaign_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a campaign's opens break from the level of the two weeks before."""
    return traffic.campaign_traffic_alerts(steps.extract_attributes(spark, data_dir), FIRST_ALERT_DAY, LAST_DAY)


def campaign_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily revenue of each campaign from 17 to 30 November 2025."""
    return traffic.forecast_revenue(insights.daily_campaign_revenue(spark, data_dir), FIRST_DAY, FORECAST_START)
