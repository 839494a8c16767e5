"""Revenue and channel reports over attribution rows.

Revenue reports read a table with one row per (campaign, channel) and its
exact confirmed revenue (see :func:`confirmed_pairs`), so they never carry
attribution rows past the first aggregation.

Revenue is always an exact decimal sum returned as a double, so rankings and
ties do not depend on the order rows were summed in. Rankings break ties by
id, which makes every report deterministic. Groupings aggregate partially
before their shuffle; the per-campaign windows run on tables with one row per
campaign and channel, which stay small however large the clickstream grows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.money import exact_sum
from adpath.plans.storage import materialize

DEFAULT_TOP_N = 10


def confirmed_pairs(
    confirmed: DataFrame,
    *,
    by: Sequence[str] = ("campaignId", "channelId"),
    ledger_by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Confirmed attribution rows to one revenue row per (campaign, channel).

    Columns: ``campaignId``, ``channelId``, ``_exact`` (exact revenue, NULL
    when no row has a cost), ``orders`` (rows with a cost) and
    ``_confirmed`` (rows). Every revenue report below reads this shape;
    :func:`adpath.operators.attribution.confirmed_revenue_pairs` builds it
    from session rows and the ledger without the row-level join; ``by`` and
    ``ledger_by`` choose other keys the same way.
    """
    extra = [expression.alias(name) for name, expression in (ledger_by or {}).items()]
    return confirmed.groupBy(*by, *extra).agg(
        exact_sum(F.col("billingCost")).alias("_exact"),
        F.count("billingCost").alias("orders"),
        F.count(F.lit(1)).alias("_confirmed"),
    )


def _revenue_by(pairs: DataFrame, keys: Sequence[str], extra=()) -> DataFrame:
    """Exact revenue per key: ``_exact`` (decimal) and ``revenue`` (double)."""
    return (
        pairs.groupBy(*keys)
        .agg(F.sum("_exact").alias("_exact"), *extra)
        .withColumn("revenue", F.col("_exact").cast("double"))
    )


def campaign_revenue(pairs: DataFrame) -> DataFrame:
    """Confirmed revenue per campaign; a campaign without confirmed rows is absent."""
    return _revenue_by(pairs, ["campaignId"]).select("campaignId", "revenue")


def top_campaigns(pairs: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` campaigns with the most confirmed revenue, highest first.

    Ties on the exact sum go to the smaller campaign id; NULL revenue is last.
    Catalyst plans the sort and limit as a per-partition top-n merged in one
    task, so only ``n`` rows per partition move.
    """
    return (
        _revenue_by(pairs, ["campaignId"])
        .orderBy(F.col("_exact").desc_nulls_last(), F.col("campaignId").asc_nulls_first())
        .limit(n)
        .select("campaignId", "revenue")
    )


def channel_sessions(attribution: DataFrame) -> DataFrame:
    """Distinct non-null sessions per campaign and channel (0 for the NULL session)."""
    return attribution.groupBy("campaignId", "channelId").agg(
        F.count_distinct("sessionId").alias("sessions")
    )


def top_channels(sessions: DataFrame) -> DataFrame:
    """Per campaign, the channel with the most sessions; ties go to the smaller id."""
    rank = Window.partitionBy("campaignId").orderBy(
        F.col("sessions").desc(), F.col("channelId").asc_nulls_first()
    )
    return (
        sessions.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("campaignId", F.col("channelId").alias("topChannel"))
    )


def revenue_by_channel(pairs: DataFrame) -> DataFrame:
    """Confirmed revenue and priced order count per channel."""
    return _revenue_by(
        pairs, ["channelId"], [F.sum("orders").alias("orders")]
    ).select("channelId", "revenue", "orders")


def campaign_channel_revenue(pairs: DataFrame) -> DataFrame:
    """Confirmed revenue per (campaign, channel) pair."""
    return _revenue_by(pairs, ["campaignId", "channelId"]).select(
        "campaignId", "channelId", "revenue"
    )


def campaign_revenue_share(pairs: DataFrame) -> DataFrame:
    """Each campaign's revenue and its share of all confirmed revenue.

    The total is a scalar subquery over the per-campaign table, evaluated
    once and passed to every task as a value.
    """
    per_campaign = _revenue_by(pairs, ["campaignId"])
    total = per_campaign.agg(F.sum("_exact").cast("double")).scalar()
    share = F.when(total != 0, F.col("revenue") / total)
    return per_campaign.select("campaignId", "revenue", share.alias("share"))


def dense_rank_descending(df: DataFrame, value: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: the dense rank of ``value``, 1 for the largest; NULLs share the rank after all others.

    A window ordered over the whole table would sort it in one task. Instead
    the distinct values (NULL among them, sorting last) are range-partitioned
    in descending order, each task numbers its own slice, and the offset of a
    slice is the number of values in the slices before it, read from a table
    with one row per slice (as many rows as shuffle partitions, however large
    the input). Rows meet their rank through a null-safe join on the exact
    value.
    """
    values = (
        df.select(F.col(value).alias("_value"))
        .distinct()
        .repartitionByRange(F.col("_value").desc_nulls_last())
        .select("_value", F.spark_partition_id().alias("_slice"))
    )
    # Range bounds are sampled, so a second evaluation could cut other slices:
    # the numbering is stored once and read by both branches.
    numbered = materialize(
        values.withColumn(
            "_within", F.row_number().over(Window.partitionBy("_slice").orderBy(F.col("_value").desc_nulls_last()))
        )
    )
    offsets = (
        numbered.groupBy("_slice")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select("_slice", (F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")).alias("_offset"))
    )
    ranks = numbered.join(F.broadcast(offsets), "_slice").select(
        "_value", (F.col("_offset") + F.col("_within")).cast("int").alias(rank)
    )
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_value")), "left").drop("_value")


def campaign_revenue_rank(pairs: DataFrame) -> DataFrame:
    """Every campaign with its dense revenue rank (1 = largest, NULL revenue last).

    Equal exact sums share a rank; the ranking never gathers all campaigns
    into one task (see :func:`dense_rank_descending`).
    """
    return dense_rank_descending(_revenue_by(pairs, ["campaignId"]), "_exact").select(
        "campaignId", "revenue", "rank"
    )


def campaign_channel_rollup(pairs: DataFrame) -> DataFrame:
    """Revenue per (campaign, channel), per campaign (channel NULL) and in total (both NULL)."""
    return (
        pairs.rollup("campaignId", "channelId")
        .agg(F.sum("_exact").cast("double").alias("revenue"))
        .select("campaignId", "channelId", "revenue")
    )


def top_channel_by_revenue(pair_revenue: DataFrame) -> DataFrame:
    """Per campaign, the channel with the most confirmed revenue, and that revenue."""
    rank = Window.partitionBy("campaignId").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("channelId").asc_nulls_first()
    )
    return (
        pair_revenue.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("campaignId", F.col("channelId").alias("topChannel"), "revenue")
    )


def top_campaigns_per_channel(pair_revenue: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` campaigns with the most revenue within each channel, ranked 1..n."""
    rank = Window.partitionBy("channelId").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("campaignId").asc_nulls_first()
    )
    return (
        pair_revenue.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= n)
        .select("channelId", "rank", "campaignId", "revenue")
    )


def campaign_channel_summary(sessions: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per (campaign, channel) holding everything both project reports need.

    ``sessions`` is :func:`channel_sessions` and ``pairs`` the confirmed
    revenue pairs; a pair with sessions but no confirmed revenue gets
    ``_confirmed`` 0. Sessions never span campaigns, so campaign revenue and
    per-campaign channel counts both follow from this table, which has one
    row per campaign and channel however large the clickstream is.
    """
    return sessions.join(pairs.select("campaignId", "channelId", "_exact", "_confirmed"), ["campaignId", "channelId"], "left").select(
        "campaignId",
        "channelId",
        "_exact",
        F.coalesce(F.col("_confirmed"), F.lit(0).cast("long")).alias("_confirmed"),
        "sessions",
    )


def top_campaigns_from_summary(summary: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """:func:`top_campaigns` computed from :func:`campaign_channel_summary`."""
    return (
        summary.where(F.col("_confirmed") > 0)
        .groupBy("campaignId")
        .agg(F.sum("_exact").alias("_exact"))
        .orderBy(F.col("_exact").desc_nulls_last(), F.col("campaignId").asc_nulls_first())
        .limit(n)
        .select("campaignId", F.col("_exact").cast("double").alias("revenue"))
    )


def joined_reports(top: DataFrame, channels: DataFrame) -> DataFrame:
    """Both reports side by side: one row per campaign in either, full outer join."""
    return top.join(channels, "campaignId", "full_outer").select("campaignId", "revenue", "topChannel")
