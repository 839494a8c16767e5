"""Conversion exports, grades, first purchases, alerts and forecasts on small built rows."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from adpath.operators import conversions, customers, traffic
from adpath.operators.events import extract_attributes
from adpath.plans import campaigns, insights, pipeline
from tests.conftest import table_dir
from tests.rows import clickstream, open_payload, purchase_payload, purchases

START = datetime.date(2025, 11, 3)
SINCE = START - datetime.timedelta(42)


def test_an_export_replaces_the_earlier_one_and_keeps_channel_ids_exact(spark, scratch_dir):
    channels = ["Mail", "mail", "Mail ", "a/b=c%", "x" * 300, ""]
    rows = []
    for i, channel in enumerate(channels):
        rows += [(f"u{i}", f"o{i}", "2025-10-01 10:00:00", "app_open", open_payload("c", channel))]
        rows += [(f"u{i}", f"b{i}{n}", f"2025-10-01 1{n}:00:00", "purchase", purchase_payload(f"p{i}")) for n in (1, 2)]
    # Named first by an event without a session, so it belongs to no channel.
    rows += [("v", "e0", "2025-09-30 00:00:00", "purchase", purchase_payload("p9")), ("u0", "e1", "2025-10-02 00:00:00", "purchase", purchase_payload("p9"))]
    ledger = purchases(spark, [(f"p{i}", "2025-10-01 11:00:00", 1.0 + i, True) for i in range(10)])
    found = conversions.channel_conversions(pipeline.tagged_purchases(clickstream(spark, rows + rows)), ledger)
    first = conversions.export_by_channel(found.where(F.col("purchaseId") == "p0"), scratch_dir)
    second = conversions.export_by_channel(found, scratch_dir)
    exported = {r.purchaseId: (r.channelId, r.eventTime.hour, r.billingCost) for r in conversions.read_export(spark, scratch_dir).collect()}
    assert exported == {f"p{i}": (channel, 11, 1.0 + i) for i, channel in enumerate(channels) if channel}
    assert len([name for name in os.listdir(f"{scratch_dir}/{second}") if name.startswith("channel=")]) == 5
    assert [r.purchaseId for r in conversions.read_export(spark, scratch_dir, first).collect()] == ["p0"]


@pytest.mark.parametrize("count", [0, 1, 3, 200])
def test_grades_equal_counting_lower_values(spark, count):
    draw = random.Random(count)
    values = [draw.choice([0, 0, 0, draw.randrange(-50, 50)]) for _ in range(count)]
    borders = customers.grade_borders(spark.createDataFrame([(v,) for v in values], "v long"), {"v": F.col("v")})["v"]
    expected = {}
    for value in sorted(set(values), reverse=True):
        expected[1 + 5 * sum(v < value for v in values) // count] = value
    assert [(grade, int(value)) for grade, value in borders] == sorted(expected.items())


def test_reports_of_no_events_are_empty(spark):
    events, ledger = extract_attributes(clickstream(spark, [])), purchases(spark, [])
    assert customers.customer_scores(events, ledger).count() == 0
    assert customers.time_to_first_purchase(events, campaigns.END).count() == 0
    assert traffic.campaign_traffic_alerts(events, START, START).count() == 0
    daily = spark.createDataFrame([], "day date, campaignId string, revenue double")
    assert traffic.forecast_revenue(daily, SINCE, START).count() == 0


def made_up_revenue(spark, level):
    """Ten campaigns with revenue ``level(campaign, day number)`` for eight weeks."""
    rows = [(SINCE + datetime.timedelta(n), f"c{c}", float(level(c, n))) for c in range(10) for n in range(56)]
    return spark.createDataFrame(rows, "day date, campaignId string, revenue double")


def squared_error(forecast, daily):
    real = {(r.campaignId, r.day): r.revenue or 0.0 for r in daily.collect()}
    return sum((r.revenue - real.get((r.campaignId, r.day), 0.0)) ** 2 for r in forecast.collect())


def test_forecast_finds_the_weekly_rhythm_and_ignores_later_days(spark):
    daily = made_up_revenue(spark, lambda c, n: (c + 1) * (30 if n % 7 == 5 else 10))
    forecast = traffic.forecast_revenue(daily, SINCE, START)
    assert squared_error(forecast, daily) < 1e-6
    changed = daily.withColumn("revenue", F.when(F.col("day") >= F.lit(START), F.lit(1e6)).otherwise(F.col("revenue")))
    assert squared_error(traffic.forecast_revenue(changed, SINCE, START), forecast) < 1e-6


def test_forecast_covers_campaigns_that_ended_long_ago(spark):
    rows = [(SINCE - datetime.timedelta(9), "old", 5.0), (START, "new", 5.0), (START - datetime.timedelta(1), "bare", None)]
    found = traffic.forecast_revenue(spark.createDataFrame(rows, "day date, campaignId string, revenue double"), SINCE, START).collect()
    assert {(r.campaignId, r.revenue) for r in found} == {("old", 0.0), ("bare", 0.0)} and len(found) == 28


def test_forecast_is_as_good_as_the_mean(spark):
    data_dir = table_dir("sf0.01")
    daily = insights.daily_campaign_revenue(spark, data_dir).persist()
    forecast = campaigns.campaign_revenue_forecast(spark, data_dir)
    known = (campaigns.FORECAST_START - campaigns.FIRST_DAY).days
    past = daily.where((F.col("day") < F.lit(campaigns.FORECAST_START)) & (F.col("day") >= F.lit(campaigns.FIRST_DAY)))
    means = past.groupBy("campaignId").agg((F.sum("revenue") / known).alias("mean"))
    plain = forecast.join(means, "campaignId").select("campaignId", "day", F.coalesce("mean", F.lit(0.0)).alias("revenue"))
    assert squared_error(forecast, daily) <= 1.1 * squared_error(plain, daily)
