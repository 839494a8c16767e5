"""Approximate reports for dashboards over very large clickstreams.

Distinct counts use HyperLogLog sketches that are exact for small groups. They merge partially on every
task, so a report over billions of events shuffles one small sketch per group
and task instead of the distinct values themselves. Cost quantiles read a
running count over the distinct costs of a campaign, weighted by how many
confirmed rows carry each cost, so repeated purchase ids are never expanded
into rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.operators.events import APP_OPEN

# Base-2 logarithm of a sketch's slots; 14 keeps estimates within about 1%.
SKETCH_SLOTS = 14


def _distinct_estimate(column: str, slots: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, slots)).cast("double")


def approx_channel_sessions(session_rows: DataFrame, slots: int = SKETCH_SLOTS) -> DataFrame:
    """Estimated distinct sessions per campaign and channel."""
    return session_rows.groupBy("campaignId", "channelId").agg(
        _distinct_estimate("sessionId", slots).alias("sessions_estimate")
    )


def approx_top_channels(estimates: DataFrame) -> DataFrame:
    """Per campaign, the channel with the largest estimated session count."""
    rank = Window.partitionBy("campaignId").orderBy(
        F.col("sessions_estimate").desc(), F.col("channelId").asc_nulls_first()
    )
    return (
        estimates.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("campaignId", F.col("channelId").alias("topChannel"))
    )


def approx_campaign_reach(extracted: DataFrame, slots: int = SKETCH_SLOTS) -> DataFrame:
    """Estimated distinct users reached by each campaign through app opens."""
    return (
        extracted.where((F.col("eventType") == APP_OPEN) & F.col("campaignId").isNotNull())
        .groupBy("campaignId")
        .agg(_distinct_estimate("userId", slots).alias("users_estimate"))
    )


def approx_cost_quantiles(priced: DataFrame) -> DataFrame:
    """Per campaign: priced confirmed orders and the median and 90th percentile cost.

    ``priced`` holds, per ``campaignId`` and ``billingCost``, the number of
    confirmed attribution rows with that cost in ``orders``, as
    :func:`adpath.operators.attribution.confirmed_revenue_pairs` gives it with
    the cost as a ledger key. Of a campaign's n costs in ascending order, the
    quantile q is the cost at position ceil(q * n): the smallest cost whose
    running count reaches q * n. The running count is a window over one row
    per distinct cost of a campaign, so a hot campaign or a purchase id
    repeated on both sides of the attribution adds weight, not rows.
    """
    priced = priced.where(F.col("billingCost").isNotNull() & (F.col("orders") > 0))
    running = Window.partitionBy("campaignId").orderBy("billingCost").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = priced.select(
        "campaignId",
        "billingCost",
        F.sum("orders").over(running).alias("_upto"),
        F.sum("orders").over(Window.partitionBy("campaignId")).alias("_n"),
    )

    def at(numerator: int, denominator: int):
        reached = F.col("_upto") * denominator >= F.col("_n") * numerator
        return F.min(F.when(reached, F.col("billingCost"))).cast("double")

    return counted.groupBy("campaignId").agg(
        F.max("_n").alias("orders"), at(1, 2).alias("p50"), at(9, 10).alias("p90")
    )
