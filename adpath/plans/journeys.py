"""Journeys, retention and buying habits of users over a data folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from adpath.operators import engagement, journeys
from adpath.operators.decay import time_decay_attribution as share_by_decay
from adpath.operators.propensity import purchase_propensity
from adpath.plans import pipeline, steps
from adpath.plans.storage import materialize
from adpath.sources.tables import load_clickstream, load_purchases

# The day from which purchases are predicted.
PREDICTION_START = datetime.date(2025, 11, 1)


def _journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    clickstream, purchases = load_clickstream(spark, data_dir), load_purchases(spark, data_dir)
    sessions = journeys.session_outcomes(pipeline.kept_events(clickstream), pipeline.purchase_rows(clickstream), purchases)
    return journeys.distinct_journeys(materialize(sessions))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of channels that lead users to a confirmed purchase, with counts and revenue."""
    return journeys.conversion_paths(_journeys(spark, data_dir))


def channel_markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions credited to channels by what would be lost without them."""
    return journeys.channel_markov_attribution(materialize(_journeys(spark, data_dir)))


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue shared among all opens of the 30 days before each purchase."""
    return share_by_decay(steps.extract_attributes(spark, data_dir), load_purchases(spark, data_dir))


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each campaign who come back, per week after their first attributed open."""
    return engagement.campaign_retention(steps.extract_attributes(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in the carts of users who bought nothing afterwards."""
    return engagement.abandoned_carts(load_clickstream(spark, data_dir))


def hot_user_session_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and sessions per user and day that session assignment has to handle."""
    return engagement.daily_user_load(pipeline.kept_events(load_clickstream(spark, data_dir)))


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each user seen in October 2025 buys in November."""
    return purchase_propensity(load_clickstream(spark, data_dir), PREDICTION_START)
