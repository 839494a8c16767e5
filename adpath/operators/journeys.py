"""User journeys: the channels that lead to a confirmed purchase, and what each is worth.

A journey is a run of a user's consecutive sessions that ends with the first
session that converts (one of its purchases is confirmed), or with the user's
last session. The next journey starts after it.

Scale. Journeys are numbered by the conversions before each session. They are
counted per user and hour, and one row per user and hour carries the count
forward, so no task sorts a hot user's whole history. Equal journeys then become
one row with a count, and everything after that reads the distinct journeys.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.money import MONEY_DECIMAL
from adpath.functions.time import hour_key, time_key
from adpath.operators.attribution import confirmed_revenue_pairs
from adpath.operators.events import APP_OPEN
from adpath.operators.sessions import SESSION_PREFIX

STEP_SEPARATOR = " > "
# Smaller removal effects are rounding, not channels on the way to a purchase.
LEAST_EFFECT = 1e-9
# Channels form a square matrix on the driver: 5,000 take 200 MB.
MAX_CHANNELS = 5000


def session_outcomes(events: DataFrame, purchase_rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per session: user, opening time and event, channel, whether it converts, exact revenue.

    ``events`` are kept events with parsed ids, ``purchase_rows`` the session
    rows that name a purchase. Copies of an open are one session.
    """
    complete = F.col("campaignId").isNotNull() & F.col("channelId").isNotNull()
    opens = (
        events.where(F.col("eventType") == APP_OPEN)
        .groupBy("userId", "eventId")
        .agg(F.max("eventTime").alias("eventTime"), F.max(F.when(complete, F.col("channelId"))).alias("_channel"))
        .select(
            "userId",
            "eventId",
            "eventTime",
            F.coalesce("_channel", F.lit("")).alias("channelId"),
            F.concat(F.lit(SESSION_PREFIX), "eventId").alias("sessionId"),
        )
    )
    credited = confirmed_revenue_pairs(purchase_rows.where(F.col("sessionId").isNotNull()), purchases, by=("sessionId",))
    return opens.join(credited, "sessionId", "left").select(
        *opens.columns,
        F.col("_confirmed").isNotNull().alias("converts"),
        F.coalesce("_exact", F.lit(0).cast(MONEY_DECIMAL)).alias("_exact"),
    )


def number_journeys(sessions: DataFrame) -> DataFrame:
    """Sessions plus ``journey``: how many of the user's earlier sessions converted."""
    timed = sessions.withColumn("_hour", hour_key()).withColumn("_converts", F.col("converts").cast("long"))
    by_hour = Window.partitionBy("userId").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timed.groupBy("userId", "_hour").agg(F.sum("_converts").alias("_n"))
    before = hours.select("userId", "_hour", F.sum("_n").over(by_hour).alias("_before"))
    within = Window.partitionBy("userId", "_hour").orderBy(time_key(), "eventId").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_converts").over(within), F.lit(0)) + F.coalesce("_before", F.lit(0))
    return timed.join(before, ["userId", "_hour"], "left").withColumn("journey", earlier).select(*sessions.columns, "journey")


def distinct_journeys(sessions: DataFrame) -> DataFrame:
    """One row per sequence of channels: ``channels, journeys, conversions, _exact``.

    A journey's channels are one array, as its path is one text in the end. Only
    a user who never buys has a long one.
    """
    steps = F.array_sort(F.collect_list(F.struct(time_key().alias("t"), "eventId", "channelId")))
    return (
        number_journeys(sessions)
        .groupBy("userId", "journey")
        .agg(steps["channelId"].alias("channels"), F.max("converts").alias("_converts"), F.sum("_exact").alias("_exact"))
        .groupBy("channels")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            F.count_if("_converts").alias("conversions"),
            F.sum(F.col("_exact").cast("decimal(38,6)")).alias("_exact"),
        )
    )


def conversion_paths(journeys: DataFrame) -> DataFrame:
    """Per path of channels: how many journeys took it, how many converted, and their revenue."""
    return (
        journeys.groupBy(F.array_join("channels", STEP_SEPARATOR).alias("path"))
        .agg(F.sum("journeys").alias("journeys"), F.sum("conversions").alias("conversions"), F.sum("_exact").cast("double").alias("revenue"))
    )


def journey_steps(journeys: DataFrame) -> DataFrame:
    """How often journeys step from one channel to the next: ``source, target, steps, conversions``.

    A null source is a journey's start and a null target its end, which
    ``conversions`` of the steps reach by a purchase.
    """
    nothing = F.array(F.lit(None).cast("string"))
    steps = F.arrays_zip(F.concat(nothing, "channels").alias("source"), F.concat("channels", nothing).alias("target"))
    return (
        journeys.select(F.explode(steps).alias("_step"), "journeys", "conversions")
        .groupBy("_step.source", "_step.target")
        .agg(F.sum("journeys").alias("steps"), F.sum("conversions").alias("conversions"))
    )


def removal_effects(steps: list[tuple]) -> dict[str, float]:
    """Share of all conversions that would be lost without each channel.

    The steps are those of :func:`journey_steps`, as a first-order Markov chain
    that ends converted or lost. Without a channel, exactly the journeys that
    ever reach it and convert from there are lost. The inverse of one matrix
    holds both chances for every channel.
    """
    channels = sorted({s[0] for s in steps} - {None})
    number = {channel: i for i, channel in enumerate([None, *channels])}
    moves, converts = np.zeros((len(number), len(number))), np.zeros(len(number))
    leaving = np.zeros(len(number))
    for source, target, count, conversions in steps:
        leaving[number[source]] += count
        if target is None:
            converts[number[source]] += conversions
        else:
            moves[number[source], number[target]] += count
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(number)) - moves / leaving[:, None])
    chance = visits @ (converts / leaving)
    if not chance[0]:
        return dict.fromkeys(channels, 0.0)
    lost = visits[0] / np.diag(visits) * chance / chance[0]
    return {channel: float(lost[number[channel]]) if lost[number[channel]] >= LEAST_EFFECT else 0.0 for channel in channels}


def channel_markov_attribution(journeys: DataFrame) -> DataFrame:
    """Conversions credited to each channel in proportion to its removal effect.

    Only the step counts reach the driver, one row per pair of channels that
    follow each other; more than ``MAX_CHANNELS`` channels raise a ``ValueError``.
    """
    counted = journey_steps(journeys)
    if counted.select("source").distinct().limit(MAX_CHANNELS + 2).count() > MAX_CHANNELS + 1:
        raise ValueError(f"more than {MAX_CHANNELS} channels: clean or group channel ids first")
    steps = [tuple(row) for row in counted.collect()]
    effects = removal_effects(steps)
    conversions = sum(step[3] for step in steps if step[1] is None)
    total = sum(effects.values())
    rows = [(channel, effect, conversions * effect / total if total else 0.0) for channel, effect in effects.items()]
    return journeys.sparkSession.createDataFrame(rows, "channelId string, removal_effect double, conversions double")
