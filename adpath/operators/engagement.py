"""How users come back, what they leave behind, and how their activity is spread.

Everything is reduced to one row per user and day, or per user and item, before
it is joined or windowed. A hot user is then bounded by the calendar and the
catalogue, not by the number of their events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.payload import attribute_map
from adpath.functions.time import utc_day
from adpath.operators.events import APP_OPEN, PURCHASE

ADD_TO_CART = "add_to_cart"
ITEM_KEY = "item_id"
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def first_attributed_opens(extracted: DataFrame) -> DataFrame:
    """Each user's earliest open with a campaign and a channel, as ``_first``: eventTime, eventId, campaignId."""
    opens = extracted.where((F.col("eventType") == APP_OPEN) & F.col("eventTime").isNotNull())
    return (
        opens.where(F.col("campaignId").isNotNull() & F.col("channelId").isNotNull())
        .groupBy("userId")
        .agg(F.min(F.struct("eventTime", "eventId", "campaignId")).alias("_first"))
    )


def campaign_retention(extracted: DataFrame) -> DataFrame:
    """Users of each campaign who open the app again, per week after their first attributed open.

    A user belongs to the campaign of their earliest open with a campaign and a
    channel. Weeks are whole periods of 168 hours from that open on. A day holds parts of at
    most two such weeks, so its first and last open tell which ones it reaches.
    """
    opens = extracted.where((F.col("eventType") == APP_OPEN) & F.col("eventTime").isNotNull())
    days = opens.groupBy("userId", utc_day(F.col("eventTime")).alias("_day")).agg(
        F.min("eventTime").alias("_from"), F.max("eventTime").alias("_to")
    )
    since = F.unix_micros("_time") - F.unix_micros("_first.eventTime")
    weekly = (
        days.join(first_attributed_opens(opens), "userId")
        .select("userId", "_first", F.explode(F.array("_from", "_to")).alias("_time"))
        .where(since >= 0)
        .select("userId", F.col("_first.campaignId").alias("campaignId"), F.floor(since / WEEK_MICROS).cast("int").alias("week"))
        .distinct()
        .groupBy("campaignId", "week")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    start = F.max(F.when(F.col("week") == 0, F.col("users"))).over(Window.partitionBy("campaignId"))
    return weekly.withColumn("retention", F.col("users") / start)


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Items put in the cart by users who bought nothing at that time or later.

    Purchases don't name items, so a user's latest purchase settles everything
    before it: one time per user decides, and no event meets another. Of each
    user and item only the latest cart event matters.
    """
    timed = events.where(F.col("eventTime").isNotNull())
    carts = (
        timed.where(F.col("eventType") == ADD_TO_CART)
        .select("userId", "eventTime", attribute_map(F.col("attributes"))[ITEM_KEY].alias("itemId"))
        .where(F.col("itemId").isNotNull())
        .groupBy("userId", "itemId")
        .agg(F.max("eventTime").alias("added_at"))
    )
    bought = timed.where(F.col("eventType") == PURCHASE).groupBy("userId").agg(F.max("eventTime").alias("_bought"))
    left = F.col("_bought").isNull() | (F.col("added_at") > F.col("_bought"))
    return carts.join(bought, "userId", "left").where(left).select("userId", "itemId", "added_at")


def daily_user_load(events: DataFrame) -> DataFrame:
    """Events and sessions per user and UTC day; rows without a time are one day of their own.

    ``events`` are those that sessions are assigned to. No session is looked up:
    a day's sessions are those opened on it, and the one still running
    when the day's first event comes before its first open.
    """
    is_open = F.col("eventType") == APP_OPEN

    def earliest(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("eventTime")))

    days = events.groupBy("userId", utc_day(F.col("eventTime")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(is_open, F.col("eventId"))).alias("_opened"),
        earliest(is_open).alias("_open"),
        earliest(~is_open).alias("_other"),
    )
    user = Window.partitionBy("userId")
    before = user.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.max(F.col("_opened") > 0).over(before), F.lit(False))
    continued = running & F.col("_other").isNotNull() & (F.col("_open").isNull() | (F.col("_other") < F.col("_open")))
    return days.select(
        "userId",
        "day",
        "events",
        (F.col("_opened") + continued.cast("long")).alias("sessions"),
        F.sum("events").over(user).alias("user_events"),
    )
