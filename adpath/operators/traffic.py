"""Levels of campaigns from day to day: unusual traffic, and revenue to expect.

Both work on tables of one row per campaign and day, which the calendar bounds.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.time import utc_day
from adpath.operators.events import APP_OPEN
from adpath.plans.storage import materialize

USUAL_DAYS = 14
ALERT_SPREADS = 5

# Half-lives, in days, of the weight that past days have in a forecast; None weighs all alike.
HALF_LIVES = (None, 28, 14, 7)
# Days before the forecast's start on which trial forecasts start.
TRIALS = (14, 21, 28)


def _days(first: Column, last: Column) -> Column:
    return F.sequence(first, last)


def _median(values: Column) -> Column:
    """Median of an array with an even number of values."""
    ordered, half = F.array_sort(values), F.size(values) / 2
    return (F.element_at(ordered, half.cast("int")) + F.element_at(ordered, half.cast("int") + 1)) / 2


def campaign_traffic_alerts(extracted: DataFrame, start: datetime.date, end: datetime.date) -> DataFrame:
    """Opens of every campaign on every day from ``start`` to ``end``, and whether they are unusual.

    The usual level is the median of the 14 days before, the spread the median distance from it. Opens more
    than five spreads away, up or down, raise an alert. Copies of an open count once; opens without
    a time or campaign don't count.
    """
    opens = extracted.where((F.col("eventType") == APP_OPEN) & F.col("eventTime").isNotNull() & F.col("campaignId").isNotNull())
    counted = opens.groupBy("campaignId", utc_day(F.col("eventTime")).alias("day")).agg(F.count_distinct("eventId").alias("opens"))
    # One map of days per campaign: days without opens are then simply absent.
    campaigns = counted.groupBy("campaignId").agg(F.map_from_entries(F.collect_list(F.struct("day", "opens"))).alias("_opens"))

    def on(day: Column) -> Column:
        return F.coalesce(F.element_at("_opens", day), F.lit(0).cast("long"))

    before = F.transform(_days(F.date_sub("day", USUAL_DAYS), F.date_sub("day", 1)), on)
    levels = (
        campaigns.select("campaignId", "_opens", F.explode(_days(F.lit(start), F.lit(end))).alias("day"))
        .select("campaignId", "day", on(F.col("day")).alias("opens"), before.alias("_before"))
        .withColumn("usual", _median(F.col("_before")))
        .withColumn("spread", _median(F.transform("_before", lambda n: F.abs(n - F.col("usual")))))
    )
    alert = F.abs(F.col("opens") - F.col("usual")) > ALERT_SPREADS * F.greatest("spread", F.lit(1.0))
    return levels.select("campaignId", "day", "opens", "usual", "spread", alert.alias("alert"))


def _weight(half_life: int | None, age: Column, days: Column) -> Column:
    """Weight of a day of this age (1: the last one) among ``days`` days; all weights add up to 1."""
    if half_life is None:
        return 1 / days
    ratio = 0.5 ** (1 / half_life)
    return F.pow(F.lit(ratio), age - 1) * (1 - ratio) / (1 - F.pow(F.lit(ratio), days))


def _forecasts(past: DataFrame, since: datetime.date, origins: list[datetime.date], days: int) -> DataFrame:
    """Forecasts of all models from each origin: ``campaignId, origin, day`` and one column per model.

    A model is a weighted mean of a campaign's earlier days, with or without the weekly rhythm that all
    campaigns share.
    """
    history = F.date_diff("origin", F.lit(since))
    known = past.select("*", F.explode(F.array(*map(F.lit, origins))).alias("origin")).where(F.col("day") < F.col("origin"))
    age = F.date_diff("origin", "day")
    levels = known.groupBy("campaignId", "origin").agg(
        *[F.sum(F.col("revenue") * _weight(h, age, history)).alias(f"level{i}") for i, h in enumerate(HALF_LIVES)]
    )
    same_days = F.size(F.filter(_days(F.lit(since), F.date_sub("origin", 1)), lambda d: F.weekday(d) == F.col("weekday")))
    weekly = known.groupBy("origin", F.weekday("day").alias("weekday")).agg(F.sum("revenue").alias("_sum"))
    total = F.sum("_sum").over(Window.partitionBy("origin"))
    rhythm = weekly.select("origin", "weekday", F.try_divide(F.col("_sum") * history, total * same_days).alias("_rhythm"))
    ahead = levels.withColumn("day", F.explode(_days(F.col("origin"), F.date_add("origin", days - 1))))
    return ahead.withColumn("weekday", F.weekday("day")).join(F.broadcast(rhythm), ["origin", "weekday"], "left").select(
        "campaignId", "origin", "day",
        *[F.col(f"level{i}").alias(f"even{i}") for i in range(len(HALF_LIVES))],
        *[(F.col(f"level{i}") * F.coalesce("_rhythm", F.lit(0.0))).alias(f"weekly{i}") for i in range(len(HALF_LIVES))],
    )


def forecast_revenue(daily: DataFrame, since: datetime.date, start: datetime.date, days: int = 14) -> DataFrame:
    """Expected revenue of every campaign for ``days`` days from ``start`` on.

    ``daily`` has one row per campaign and day with revenue; missing days count as 0 from ``since`` on.
    Only rows before ``start`` are read. The model is the one whose trial forecasts, made
    two to four weeks earlier for days now known, have the least squared error. A campaign last seen before
    ``since`` gets 0.
    """
    earlier = materialize(daily.where(F.col("day") < F.lit(start)).select("campaignId", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    past = earlier.where(F.col("day") >= F.lit(since))
    trials = [start - datetime.timedelta(n) for n in TRIALS if start - datetime.timedelta(n + 7) >= since]
    models = [f"{kind}{i}" for kind in ("even", "weekly") for i in range(len(HALF_LIVES))]
    best = models[0]
    if trials:
        tried = _forecasts(past, since, trials, days).where(F.col("day") < F.lit(start)).join(past, ["campaignId", "day"], "left")
        real = F.coalesce("revenue", F.lit(0.0))
        errors = tried.agg(*[F.sum(F.pow(F.col(m) - real, 2)).alias(m) for m in models]).first()
        best = min(models, key=lambda m: errors[m] if errors[m] is not None else 0.0)
    forecast = _forecasts(past, since, [start], days).select("campaignId", "day", F.col(best).alias("revenue"))
    calendar = F.explode(_days(F.lit(start), F.lit(start + datetime.timedelta(days - 1))))
    campaigns = earlier.select("campaignId").distinct().select("campaignId", calendar.alias("day"))
    return campaigns.join(forecast, ["campaignId", "day"], "left").select("campaignId", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
