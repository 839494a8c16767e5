"""Analyses over sessions and attributed revenue.

Funnels, time series, per-user activity, first-touch credit and channel
overlap. Per-session and per-user figures are built by aggregating to one row
per session or user before any join, so joins run on compact tables and no
hot user or campaign is ever gathered into one task with its raw events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.money import MONEY_DECIMAL, exact_sum
from adpath.functions.time import seconds_between, time_key, utc_day, utc_hour
from adpath.operators.events import APP_OPEN, PURCHASE

# Channels given their own column in the pivot, in column order; matched exactly.
KNOWN_CHANNELS = (
    "Search Ads",
    "Social Feed",
    "Video Promo",
    "Mail Digest",
    "Partner Net",
    "Push Notice",
    "Affiliate Hub",
    "Display Net",
)


def channel_column(channel: str) -> str:
    """Column name of a channel: lower case with underscores."""
    return channel.lower().replace(" ", "_")


def campaign_funnel(session_rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per campaign: sessions, those with a purchase event, a matched and a confirmed purchase.

    A session row meets at most one row per purchase id: the ledger collapses
    to whether an id has a confirmed row, so an id repeated in both the
    clickstream and the ledger costs one match per session row, not one row
    per pair of repeats. Rows without an id skip the join. Sessions with a
    NULL id are left out.
    """
    outcomes = (
        purchases.where(F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(F.max(F.coalesce(F.col("isConfirmed"), F.lit(False))).alias("_confirmed"))
        .withColumn("_matched", F.lit(True))
    )
    rows = session_rows.where(F.col("sessionId").isNotNull()).select("sessionId", "campaignId", "purchaseId")
    keyed = rows.where(F.col("purchaseId").isNotNull()).join(outcomes, "purchaseId", "left")
    unkeyed = rows.where(F.col("purchaseId").isNull()).select(
        "purchaseId", "sessionId", "campaignId", F.lit(None).alias("_confirmed"), F.lit(None).alias("_matched")
    )
    per_session = (
        keyed.unionByName(unkeyed)
        .groupBy("sessionId", "campaignId")
        .agg(
            (F.count("purchaseId") > 0).alias("_event"),
            F.max(F.coalesce(F.col("_matched"), F.lit(False))).alias("_match"),
            F.max(F.coalesce(F.col("_confirmed"), F.lit(False))).alias("_converted"),
        )
    )
    counted = per_session.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("_event"), F.lit(1))).alias("with_purchase_event"),
        F.count(F.when(F.col("_match"), F.lit(1))).alias("with_match"),
        F.count(F.when(F.col("_converted"), F.lit(1))).alias("converted"),
    )
    return counted.withColumn("conversion", F.col("converted") / F.col("sessions"))

def campaign_order_value(pairs: DataFrame) -> DataFrame:
    """Per campaign: priced confirmed orders, their exact revenue and the average.

    ``pairs`` holds confirmed revenue per campaign (and any finer key), as
    :func:`adpath.operators.reports.confirmed_pairs` gives it.
    """
    return (
        pairs.where(F.col("orders") > 0)
        .groupBy("campaignId")
        .agg(F.sum("orders").alias("orders"), F.sum("_exact").cast("double").alias("revenue"))
        .withColumn("average", F.col("revenue") / F.col("orders"))
    )


def purchase_day() -> dict:
    """The ledger key of :func:`daily_campaign_revenue`: the UTC day of purchase."""
    return {"day": utc_day(F.col("purchaseTime"))}


def daily_campaign_revenue(daily: DataFrame) -> DataFrame:
    """Confirmed revenue and order rows per UTC day of purchase and campaign.

    ``daily`` holds confirmed revenue per campaign and :func:`purchase_day`;
    purchases without a time are left out.
    """
    return daily.where(F.col("day").isNotNull()).select(
        "day", "campaignId", F.col("_exact").cast("double").alias("revenue"),
        F.col("_confirmed").alias("orders"), "_exact",
    )


def cumulative_daily_revenue(daily: DataFrame) -> DataFrame:
    """Each campaign's daily revenue and its running total up to that day.

    The window runs over the per-day table (campaigns times days), never
    over purchases, so a hot campaign is a few hundred rows here.
    """
    running = Window.partitionBy("campaignId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day",
        "campaignId",
        "revenue",
        F.sum(F.coalesce(F.col("_exact"), F.lit(0).cast(MONEY_DECIMAL))).over(running).cast("double").alias("running"),
    )


def hourly_channel_opens(extracted: DataFrame) -> DataFrame:
    """App opens per UTC hour and channel."""
    return (
        extracted.where(
            (F.col("eventType") == APP_OPEN)
            & F.col("eventTime").isNotNull()
            & F.col("channelId").isNotNull()
        )
        .groupBy(utc_hour(F.col("eventTime")).alias("hour"), "channelId")
        .agg(F.count(F.lit(1)).alias("opens"))
    )


def session_durations(tagged: DataFrame) -> DataFrame:
    """Per session: user, campaign, channel, start, end, event count and length in seconds."""
    is_opening = (F.col("eventType") == APP_OPEN) & (
        F.col("sessionId") == F.concat(F.lit("s"), F.col("eventId"))
    )
    return (
        tagged.where(F.col("sessionId").isNotNull())
        .groupBy("sessionId")
        .agg(
            F.max(F.when(is_opening, F.col("userId"))).alias("userId"),
            F.max("sessionCampaignId").alias("campaignId"),
            F.max("sessionChannelId").alias("channelId"),
            F.min(F.when(is_opening, F.col("eventTime"))).alias("started"),
            F.max("eventTime").alias("ended"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn("seconds", seconds_between(F.col("started"), F.col("ended")))
    )


def _user_confirmed_revenue(tagged: DataFrame, purchases: DataFrame) -> DataFrame:
    """Exact confirmed revenue credited to each user: ``userId``, ``_exact``.

    A confirmed attribution row with a session comes from a purchase event in
    that session matched with a confirmed ledger row, and a session belongs
    to the user of its events, so those events and the confirmed ledger give
    each user's credit without rebuilding session rows. Events collapse to a
    count per (user, purchase id) and the ledger to one exact cost sum per id,
    both before their shuffle, so an id repeated on both sides costs one
    product per user. A user with credited rows but no cost gets NULL.
    """
    references = (
        tagged.where(
            (F.col("eventType") == PURCHASE) & F.col("purchaseId").isNotNull() & F.col("sessionId").isNotNull()
        )
        .groupBy("userId", "purchaseId")
        .agg(F.count(F.lit(1)).alias("_refs"))
    )
    confirmed = (
        purchases.where(F.col("isConfirmed") & F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(exact_sum(F.col("billingCost")).alias("_cost"))
    )
    return (
        references.join(confirmed, "purchaseId")
        .groupBy("userId")
        .agg(F.sum(F.col("_cost") * F.col("_refs")).alias("_exact"))
    )


def user_activity(events: DataFrame, tagged: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per user of the clickstream: rows, sessions, purchase events and attributed revenue.

    ``tagged`` needs opens and purchase events only. Every open starts a session,
    so sessions are counted without looking any up.
    """
    rows = events.groupBy("userId").agg(F.count(F.lit(1)).alias("events"))
    counts = tagged.groupBy("userId").agg(
        F.count_distinct(F.when(F.col("eventType") == APP_OPEN, F.col("eventId"))).alias("sessions"),
        F.count(F.when(F.col("eventType") == PURCHASE, F.col("purchaseId"))).alias("purchase_events"),
    )
    revenue = _user_confirmed_revenue(tagged, purchases).select("userId", F.col("_exact").cast("double").alias("revenue"))
    return (
        rows.join(counts, "userId", "left")
        .join(revenue, "userId", "left")
        .select("userId", "events", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sessions", "purchase_events")], "revenue")
    )


def first_touch_revenue(tagged: DataFrame, purchases: DataFrame) -> DataFrame:
    """Confirmed revenue credited to the campaign of each user's first complete open."""
    complete_open = (
        (F.col("eventType") == APP_OPEN)
        & F.col("campaignId").isNotNull()
        & F.col("channelId").isNotNull()
    )
    first_touch = (
        tagged.where(complete_open)
        .groupBy("userId")
        .agg(F.min(F.struct(time_key().alias("t"), F.col("eventId").alias("e"), F.col("campaignId").alias("c"))).alias("_first"))
        .select("userId", F.col("_first.c").alias("_touch"))
    )
    per_user = _user_confirmed_revenue(tagged, purchases)
    credited = per_user.join(first_touch, "userId", "left").withColumn(
        "campaignId", F.coalesce(F.col("_touch"), F.lit(""))
    )
    return credited.groupBy("campaignId").agg(
        F.sum("_exact").cast("double").alias("revenue"), F.count(F.lit(1)).alias("users")
    )


def user_purchase_gaps(events: DataFrame) -> DataFrame:
    """Each timed purchase event with the time of the user's previous one and the gap.

    Order: time, then event id, so identical copies give a gap of 0. Purchases
    are sorted per user and hour; the first of an hour takes the last purchase
    of the user's earlier hours, which a table of one row per user and hour
    carries forward. No task sorts a user's whole history.
    """
    purchases = events.where((F.col("eventType") == PURCHASE) & F.col("eventTime").isNotNull()).select(
        "userId", "eventId", "eventTime", utc_hour(F.col("eventTime")).alias("_hour")
    )
    by_hour = Window.partitionBy("userId").orderBy("_hour")
    earlier = (
        purchases.groupBy("userId", "_hour")
        .agg(F.max("eventTime").alias("_last"))
        .select("userId", "_hour", F.lag("_last").over(by_hour).alias("_earlier"))
    )
    within = Window.partitionBy("userId", "_hour").orderBy("eventTime", "eventId")
    previous = F.coalesce(F.lag("eventTime").over(within), F.col("_earlier"))
    return (
        purchases.join(earlier, ["userId", "_hour"], "left")
        .withColumn("previous", previous)
        .select(
            "userId",
            "eventId",
            "eventTime",
            "previous",
            seconds_between(F.col("previous"), F.col("eventTime")).alias("gap_seconds"),
        )
    )


def channel_session_pivot(sessions: DataFrame, channels: Sequence[str] = KNOWN_CHANNELS) -> DataFrame:
    """Sessions per campaign spread over one column per known channel, plus other and total."""
    known = [F.coalesce(F.sum(F.when(F.col("channelId") == c, F.col("sessions"))), F.lit(0)).alias(channel_column(c)) for c in channels]
    is_known = F.coalesce(F.col("channelId").isin(list(channels)), F.lit(False))
    return sessions.groupBy("campaignId").agg(
        *known,
        F.coalesce(F.sum(F.when(~is_known, F.col("sessions"))), F.lit(0)).alias("other"),
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("total"),
    )


def _complete_opens(extracted: DataFrame) -> DataFrame:
    return extracted.where(
        (F.col("eventType") == APP_OPEN)
        & F.col("campaignId").isNotNull()
        & F.col("channelId").isNotNull()
    )


def campaign_switching_users(extracted: DataFrame) -> DataFrame:
    """Users whose complete opens name two or more campaigns."""
    return (
        _complete_opens(extracted)
        .groupBy("userId")
        .agg(F.count_distinct("campaignId").alias("campaigns"), F.count(F.lit(1)).alias("opens"))
        .where(F.col("campaigns") >= 2)
    )


def channel_overlap(extracted: DataFrame) -> DataFrame:
    """Users shared by each pair of channels (a < b).

    Users are first reduced to their sorted channel set and counted per
    distinct set; channel pairs are then expanded once per distinct set, not
    once per user, and weighted by that set's user count.
    """
    channel_sets = (
        _complete_opens(extracted)
        .groupBy("userId")
        .agg(F.array_sort(F.collect_set("channelId")).alias("_set"))
        .where(F.size("_set") >= 2)
        .groupBy("_set")
        .agg(F.count(F.lit(1)).alias("_users"))
    )
    first = channel_sets.select("_set", "_users", F.posexplode("_set").alias("_i", "channel_a"))
    pairs = first.select(
        "_users",
        "channel_a",
        F.explode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("channel_b"),
    )
    return pairs.groupBy("channel_a", "channel_b").agg(F.sum("_users").alias("users"))


def unattributed_revenue(pairs: DataFrame) -> DataFrame:
    """Confirmed revenue split into orphan, incomplete-open and attributed parts, and the total.

    ``pairs`` holds confirmed revenue per ``campaignId`` and ``orphan``
    (true for rows whose session id is NULL), as
    :func:`adpath.operators.attribution.confirmed_revenue_pairs` gives it.
    """

    def part(condition):
        return F.coalesce(
            F.sum(F.when(condition, F.col("_exact"))), F.lit(0).cast(MONEY_DECIMAL)
        ).cast("double")

    orphan = F.col("orphan")
    incomplete = ~F.col("orphan") & (F.col("campaignId") == "")
    attributed = F.col("campaignId") != ""
    return pairs.agg(
        part(orphan).alias("orphan_revenue"),
        part(incomplete).alias("incomplete_revenue"),
        part(attributed).alias("attributed_revenue"),
        part(F.lit(True)).alias("total_revenue"),
    )
