import datetime

import pytest

from adpath.operators import reports
from adpath.operators.attribution import attribute_purchases, confirmed_purchases
from tests.rows import purchases

ROWS = "sessionId string, campaignId string, channelId string, purchaseId string"
ATTRIBUTION = ("purchaseId string, purchaseTime timestamp, billingCost double, isConfirmed boolean, "
               "sessionId string, campaignId string, channelId string")
T = datetime.datetime


def test_join_keeps_every_session_row(spark):
    ledger = purchases(spark, [
        ("order-7", "2025-10-03 08:15:00", 12.5, True),
        ("order-7", "2025-10-05 09:00:00", 9.99, False),
    ])
    rows = spark.createDataFrame(
        [("sA", "spring", "mail", "order-7"), ("sA", "spring", "mail", None), ("sB", "", "", "gone")], ROWS
    )
    out = {(r.sessionId, r.purchaseId, r.billingCost) for r in attribute_purchases(rows, ledger).collect()}
    assert out == {("sA", "order-7", 12.5), ("sA", "order-7", 9.99), ("sA", None, None), ("sB", None, None)}


def _attribution(spark):
    bought = T(2025, 11, 2, 18, 30)
    return spark.createDataFrame([
        ("order-1", bought, 20.25, True, "sA", "spring", "mail"),
        ("order-2", bought, 4.75, True, "sB", "spring", "video"),
        ("order-3", bought, 99.0, False, "sC", "spring", "mail"),
        ("order-4", bought, 30.0, True, "sD", "autumn", "video"),
    ], ATTRIBUTION)


REVENUES = [("autumn", 30.0), ("spring", 25.0)]
CHANNELS = [("autumn", "video"), ("spring", "mail")]


def test_top_campaigns_and_channels(spark):
    attribution = _attribution(spark)
    top = reports.top_campaigns(reports.confirmed_pairs(confirmed_purchases(attribution))).collect()
    assert [tuple(r) for r in top] == REVENUES
    channels = reports.top_channels(reports.channel_sessions(attribution)).collect()
    assert sorted(map(tuple, channels)) == CHANNELS


def test_summary_gives_the_same_reports(spark):
    attribution = _attribution(spark)
    summary = reports.campaign_channel_summary(
        reports.channel_sessions(attribution), reports.confirmed_pairs(confirmed_purchases(attribution))
    )
    assert [tuple(r) for r in reports.top_campaigns_from_summary(summary).collect()] == REVENUES
    assert sorted(map(tuple, reports.top_channels(summary).collect())) == CHANNELS


def test_revenue_is_an_exact_decimal_sum(spark):
    rows = [("p", None, cost, True, "s", "c", "h") for cost in (0.1, 0.2)]
    revenue = reports.campaign_revenue(reports.confirmed_pairs(spark.createDataFrame(rows, ATTRIBUTION))).collect()
    assert revenue[0].revenue == 0.3


def test_top_n_cuts_and_breaks_ties_by_id(spark):
    rows = [(f"p{i}", None, 10.0 if i % 2 else 5.0, True, f"s{i}", f"c{i:02d}", "h") for i in range(12)]
    confirmed = reports.confirmed_pairs(spark.createDataFrame(rows, ATTRIBUTION))
    top = reports.top_campaigns(confirmed).collect()
    assert [r.campaignId for r in top] == ["c01", "c03", "c05", "c07", "c09", "c11", "c00", "c02", "c04", "c06"]
    assert len(reports.top_campaigns(confirmed, 3).collect()) == 3
    assert reports.top_campaigns(confirmed, 0).collect() == []


def test_top_channel_counts_sessions_not_purchases(spark):
    rows = [("p1", None, 1.0, True, "s1", "c", "a"), ("p2", None, 1.0, True, "s1", "c", "a"),
            ("p3", None, 1.0, True, "s1", "c", "a"), (None, None, None, None, "s2", "c", "b"),
            (None, None, None, None, "s3", "c", "b")]
    sessions = reports.channel_sessions(spark.createDataFrame(rows, ATTRIBUTION))
    assert [tuple(r) for r in reports.top_channels(sessions).collect()] == [("c", "b")]


def test_rollup_share_and_rank(spark):
    confirmed = reports.confirmed_pairs(confirmed_purchases(_attribution(spark)))
    rollup = {(r.campaignId, r.channelId): r.revenue for r in reports.campaign_channel_rollup(confirmed).collect()}
    assert rollup[(None, None)] == 55.0 and rollup[("spring", None)] == 25.0 and rollup[("autumn", "video")] == 30.0
    shares = {r.campaignId: r.share for r in reports.campaign_revenue_share(confirmed).collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-12
    ranks = {r.campaignId: r.rank for r in reports.campaign_revenue_rank(confirmed).collect()}
    assert ranks == {"autumn": 1, "spring": 2}


def test_repeated_purchase_events_count_each_time(spark):
    from adpath.plans import pipeline
    from tests.rows import clickstream, open_payload, purchase_payload

    events = clickstream(spark, [
        ("u", "o", "2024-01-01 00:00:00", "app_open", open_payload("c", "h")),
        ("u", "p1", "2024-01-01 00:00:05", "purchase", purchase_payload("x")),
        ("u", "p2", "2024-01-01 00:00:06", "purchase", purchase_payload("x")),
        ("u", "p2", "2024-01-01 00:00:06", "purchase", purchase_payload("x")),
    ])
    ledger = purchases(spark, [("x", "2024-01-01 00:00:07", 5.0, True), ("y", None, 1.0, True)])
    attribution = pipeline.attribution(events, ledger)
    assert attribution.count() == 3
    assert [tuple(r) for r in reports.campaign_revenue(reports.confirmed_pairs(confirmed_purchases(attribution))).collect()] == [("c", 15.0)]
    assert [tuple(r) for r in reports.campaign_revenue(pipeline.revenue_pairs(events, ledger)).collect()] == [("c", 15.0)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_revenue_pairs_equal_the_row_level_join(spark):
    from adpath.operators.attribution import confirmed_revenue_pairs

    session_rows = spark.createDataFrame([
        ("s1", "c1", "h1", "x"), ("s1", "c1", "h1", "x"), ("s2", "c1", "h2", "x"),
        ("s3", "c2", "h1", "y"), ("s3", "c2", "h1", "z"), ("s4", "", "", None),
        (None, "", "", "x"), ("s5", "c3", "h1", "nothing"),
    ], "sessionId string, campaignId string, channelId string, purchaseId string")
    ledger = purchases(spark, [
        ("x", "2024-01-01 00:00:00", 2.5, True), ("x", "2024-01-01 00:00:00", 2.5, True),
        ("x", "2024-01-02 00:00:00", 0.1, True), ("x", None, 9.0, False),
        ("y", None, None, True), ("z", None, 1.0, None), (None, None, 4.0, True),
    ])
    expected = reports.confirmed_pairs(confirmed_purchases(attribute_purchases(session_rows, ledger)))
    got = confirmed_revenue_pairs(session_rows, ledger)
    assert _same(got, expected)
    revenue = {(r.campaignId, r.channelId): (float(r._exact) if r._exact is not None else None, r.orders, r._confirmed)
               for r in got.collect()}
    assert revenue == {("c1", "h1"): (10.2, 6, 6), ("c1", "h2"): (5.1, 3, 3),
                       ("", ""): (5.1, 3, 3), ("c2", "h1"): (None, 0, 1)}


def test_revenue_pairs_equal_the_row_level_join_on_odd_tables(spark):
    from adpath.operators.attribution import confirmed_revenue_pairs
    from adpath.plans import pipeline
    from adpath.sources.tables import load_clickstream, load_purchases
    from tests.conftest import table_dir

    data_dir = table_dir("odd")
    rows = pipeline.clickstream_sessions(load_clickstream(spark, data_dir))
    ledger = load_purchases(spark, data_dir)
    expected = reports.confirmed_pairs(confirmed_purchases(attribute_purchases(rows, ledger)))
    assert _same(confirmed_revenue_pairs(rows, ledger), expected)


def test_daily_revenue_pairs_equal_the_row_level_join_on_odd_tables(spark):
    from adpath.operators.attribution import confirmed_revenue_pairs
    from adpath.operators.insights import purchase_day
    from adpath.plans import pipeline
    from adpath.sources.tables import load_clickstream, load_purchases
    from tests.conftest import table_dir

    data_dir = table_dir("odd")
    rows = pipeline.clickstream_sessions(load_clickstream(spark, data_dir))
    ledger = load_purchases(spark, data_dir)
    confirmed = confirmed_purchases(attribute_purchases(rows, ledger))
    expected = reports.confirmed_pairs(confirmed, by=("campaignId",), ledger_by=purchase_day())
    got = confirmed_revenue_pairs(rows, ledger, by=("campaignId",), ledger_by=purchase_day())
    assert _same(got, expected)


def test_funnel_counts_sessions_once_whatever_the_repeats(spark):
    from adpath.operators.insights import campaign_funnel

    ledger = purchases(spark, [
        ("p1", "2000-01-01 10:10:10", 10.0, False),
        ("p1", "2000-01-01 10:10:10", 10.0, False),
        ("p2", "2000-01-02 10:10:10", 5.0, False),
        ("p2", "2000-01-03 10:10:10", 5.0, True),
        ("p3", "2000-01-04 10:10:10", 1.0, None),
    ])
    rows = spark.createDataFrame([
        ("s1", "c1", "ch1", "p1"), ("s1", "c1", "ch1", "p1"), ("s2", "c1", "ch1", "p2"),
        ("s2", "c1", "ch1", "p2"), ("s3", "c1", "ch2", None), ("s4", "c1", "ch2", "missing"),
        ("s5", "", "", "p3"), ("s6", "", "", None), (None, "", "", "p2"),
    ], ROWS)
    out = {r["campaignId"]: tuple(r)[1:] for r in campaign_funnel(rows, ledger).collect()}
    assert out == {"c1": (4, 3, 2, 1, 0.25), "": (2, 1, 1, 0, 0.0)}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_dense_rank_over_slices_matches_brute_force(spark, coalesce):
    import decimal
    import random

    from adpath.operators.reports import dense_rank_descending

    rng = random.Random(7)
    values = [decimal.Decimal(rng.randint(-30, 30)) / 4 for _ in range(400)] + [None] * 5
    rows = [(f"k{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value decimal(20,2)")
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    expected = {k: (distinct.index(v) + 1 if v is not None else len(distinct) + 1) for k, v in rows}
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {r["key"]: r["rank"] for r in dense_rank_descending(df, "value").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert got == expected


def test_user_revenue_multiplies_repeats_on_both_sides(spark):
    from adpath.operators.insights import first_touch_revenue, user_activity

    tagged = spark.createDataFrame([
        ("u1", "e1", T(2000, 1, 1, 9), "app_open", "c1", "ch1", None, "se1"),
        ("u1", "e2", T(2000, 1, 1, 10), "purchase", None, None, "p1", "se1"),
        ("u1", "e2", T(2000, 1, 1, 10), "purchase", None, None, "p1", "se1"),
        ("u1", "e3", T(2000, 1, 1, 11), "purchase", None, None, "p2", "se1"),
        ("u1", "e0", T(2000, 1, 1, 8), "purchase", None, None, "p1", None),
        ("u2", "e4", T(2000, 1, 1, 9), "app_open", "c2", None, None, "se4"),
        ("u2", "e5", T(2000, 1, 1, 10), "purchase", None, None, "p2", "se4"),
        ("u2", "e6", T(2000, 1, 1, 11), "purchase", None, None, "p3", "se4"),
        ("u3", "e7", T(2000, 1, 1, 9), "app_open", "c1", "ch1", None, "se7"),
    ], "userId string, eventId string, eventTime timestamp, eventType string, campaignId string, "
       "channelId string, purchaseId string, sessionId string")
    ledger = purchases(spark, [
        ("p1", "2000-01-01 10:00:00", 10.0, True),
        ("p1", "2000-01-01 10:00:00", 10.0, True),
        ("p2", "2000-01-01 11:00:00", None, True),
        ("p3", "2000-01-01 11:00:00", 99.0, False),
    ])
    activity = {r["userId"]: tuple(r)[1:] for r in user_activity(tagged.select("userId"), tagged, ledger).collect()}
    assert activity == {"u1": (5, 1, 4, 40.0), "u2": (3, 1, 2, None), "u3": (1, 1, 0, None)}
    touch = {r["campaignId"]: (r["revenue"], r["users"]) for r in first_touch_revenue(tagged, ledger).collect()}
    assert touch == {"c1": (40.0, 1), "": (None, 1)}
