"""Credit shared among all app opens that led to a purchase, recent ones counting most.

A purchase and each open before it would form a pair, and a hot user has far too many of
those. The weight of a pair is a power of the time between the two, so sums of weights
can be carried along the clock instead: :func:`decayed_sums` gives every
row the weighted sum of what lies behind it, from running sums within the hour, one
row per hour in between, and running sums within the hour at the window's far end.
Purchases take their total weight from the opens behind them, then opens take
their credit from the purchases ahead of them, with time running backwards. No two events
ever meet, and a user's history is spread over as many tasks as it has hours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.money import exact_sum
from adpath.operators.events import APP_OPEN, PURCHASE

HOUR = 3600 * 1_000_000
WINDOW_HOURS = 720
HALF_LIFE_HOURS = 168


def decayed_sums(points: DataFrame, values: Sequence[str], window_hours: int = WINDOW_HOURS, half_life_hours: int = HALF_LIFE_HOURS) -> DataFrame:
    """``points`` with each of ``values`` replaced by its weighted sum over the window behind a row.

    Points have ``userId``, ``_time`` (microseconds) and the values, null where a point
    adds nothing. A value counts for points of its user up to ``window_hours`` later, both
    ends included, and halves every ``half_life_hours``.
    """

    def growth(hours: Column) -> Column:
        return F.pow(F.lit(2.0), hours / half_life_hours)

    def weighted(name: str, hours: Column) -> Column:
        return F.coalesce(F.col(name) * growth(hours), F.lit(0.0))

    adds = F.coalesce(*values).isNotNull()
    timed = points.withColumn("_hour", F.floor(F.col("_time") / HOUR)).withColumn("_offset", F.col("_time") / HOUR - F.col("_hour"))

    # Whole hours in between. Each stands in its own stretch of the clock and the next one, so powers stay small.
    hours = timed.groupBy("userId", "_hour").agg(*[F.sum(weighted(v, F.col("_offset") - 1)).alias(v) for v in values], F.max(adds).alias("_adds"))
    own = F.floor(F.col("_hour") / window_hours)
    stretched = hours.withColumn("_own", own).withColumn(
        "_stretch", F.explode(F.when(F.col("_adds"), F.array(own, own + 1)).otherwise(F.array(own)))
    )
    between = Window.partitionBy("userId", "_stretch").orderBy("_hour").rangeBetween(1 - window_hours, -1)
    place = F.col("_hour") - F.col("_stretch") * window_hours
    whole = stretched.select(
        "userId",
        "_hour",
        (F.col("_own") == F.col("_stretch")).alias("_asked"),
        *[(F.coalesce(F.sum(F.col(v) * growth(place)).over(between), F.lit(0.0)) * growth(1 - place)).alias(f"_whole_{v}") for v in values],
    ).where("_asked").drop("_asked")

    # The hour itself, and the one at the window's far end, moved on by the window.
    far = timed.where(adds).withColumn("_hour", F.col("_hour") + window_hours)
    rows = timed.withColumn("_far", F.lit(False)).unionByName(far.withColumn("_far", F.lit(True)))
    hour = Window.partitionBy("userId", "_hour")
    before = hour.orderBy("_offset").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = hour.orderBy(F.desc("_offset")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows
    for v in values:
        sums = sums.withColumn(f"_near_{v}", F.sum(F.when(~F.col("_far"), weighted(v, F.col("_offset")))).over(before))
        sums = sums.withColumn(f"_far_{v}", F.sum(F.when(F.col("_far"), weighted(v, F.col("_offset") - window_hours))).over(after))
    zero = F.lit(0.0)
    return (
        sums.where(~F.col("_far"))
        .join(whole, ["userId", "_hour"])
        .select(
            *[c for c in points.columns if c not in values],
            *[
                ((F.coalesce(f"_near_{v}", zero) + F.coalesce(f"_far_{v}", zero) + F.col(f"_whole_{v}")) * growth(-F.col("_offset"))).alias(v)
                for v in values
            ],
        )
    )


def _sales(extracted: DataFrame, purchases: DataFrame) -> DataFrame:
    """Confirmed, priced purchases per user and time of their event: how many and their cost."""
    ledger = (
        purchases.where(F.col("isConfirmed") & F.col("billingCost").isNotNull())
        .groupBy("purchaseId")
        .agg(F.count(F.lit(1)).alias("_rows"), exact_sum(F.col("billingCost")).alias("_cost"))
    )
    named = extracted.where((F.col("eventType") == PURCHASE) & F.col("eventTime").isNotNull() & F.col("purchaseId").isNotNull())
    return (
        named.groupBy("userId", F.unix_micros("eventTime").alias("_time"), "purchaseId")
        .agg(F.count(F.lit(1)).alias("_refs"))
        .join(ledger, "purchaseId")
        .groupBy("userId", "_time")
        .agg(
            F.sum(F.col("_refs") * F.col("_rows")).cast("double").alias("_sales"),
            F.sum(F.col("_cost") * F.col("_refs")).cast("double").alias("_revenue"),
        )
    )


def _touches(extracted: DataFrame) -> DataFrame:
    """Attributed opens, each event once, counted per user, time, campaign and channel."""
    opens = extracted.where(
        (F.col("eventType") == APP_OPEN) & F.col("eventTime").isNotNull() & F.col("campaignId").isNotNull() & F.col("channelId").isNotNull()
    )
    return (
        opens.select("userId", "eventId", F.unix_micros("eventTime").alias("_time"), "campaignId", "channelId")
        .distinct()
        .groupBy("userId", "_time", "campaignId", "channelId")
        .agg(F.count(F.lit(1)).cast("double").alias("_touches"))
    )


def time_decay_attribution(extracted: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sales and revenue per campaign and channel, shared among all opens of the 30 days before each purchase.

    An open's weight halves with every seven days before the purchase. A purchase without
    such an open goes whole to the empty campaign and channel.
    """
    sales, touches = _sales(extracted, purchases), _touches(extracted)
    asked = sales.withColumn("_touches", F.lit(None).cast("double")).unionByName(
        touches.groupBy("userId", "_time").agg(F.sum("_touches").alias("_touches")), allowMissingColumns=True
    )
    weighed = decayed_sums(asked, ["_touches"]).where(F.col("_sales").isNotNull())
    reached = F.col("_touches") > 0
    # Seen from an open, purchases lie ahead, so time runs backwards.
    shares = weighed.where(reached).select(
        "userId", (-F.col("_time")).alias("_time"), (F.col("_sales") / F.col("_touches")).alias("_sales"), (F.col("_revenue") / F.col("_touches")).alias("_revenue")
    )
    opened = touches.withColumn("_time", -F.col("_time"))
    credited = decayed_sums(shares.unionByName(opened, allowMissingColumns=True), ["_sales", "_revenue"]).where(F.col("_touches").isNotNull())
    parts = credited.select("campaignId", "channelId", *[(F.col(v) * F.col("_touches")).alias(v) for v in ("_sales", "_revenue")]).where(F.col("_sales") > 0)
    rest = weighed.where(~reached).select(F.lit("").alias("campaignId"), F.lit("").alias("channelId"), "_sales", "_revenue")
    return parts.unionByName(rest).groupBy("campaignId", "channelId").agg(F.sum("_sales").alias("sales"), F.sum("_revenue").alias("revenue"))
