"""Journeys, credit by removal, retention, load and merging, compared with plain statements of them."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpath.operators import engagement, journeys, propensity
from adpath.operators.ledger import merge_purchases
from adpath.plans import pipeline
from tests import brute
from tests.rows import clickstream, open_payload, purchase_payload, purchases

CHANNELS = [None, "Mail", "Search", "Video > Promo", "Shop"]


def made_up_events(seed, users=12, count=400):
    """Random events within a few hours, so that many share a second or stand on both sides of an hour; some come twice."""
    draw, rows = random.Random(seed), []
    for i in range(count):
        user = f"u{draw.choice([0, 0, 0, draw.randrange(users)])}"
        time = None if draw.random() < 0.03 else f"2025-10-{draw.randint(1, 9):02d} {draw.randint(22, 23)}:{draw.choice(['00', '59'])}:{draw.randint(57, 59)}"
        kind = draw.choice(["app_open", "purchase", "app_close", "app_open"])
        payload = open_payload("c1", draw.choice(CHANNELS)) if kind == "app_open" else purchase_payload(f"p{draw.randrange(60)}")
        rows.append((user, f"e{i:04d}", time, kind, payload if kind != "app_close" else None))
    return rows + draw.sample(rows, 20)


LEDGER = [(f"p{i}", "2025-10-05 00:00:00", i + 0.25 if i % 7 else None, (True, False, None, False)[i % 4]) for i in range(50)]
LEDGER += [("p4", "2025-10-06 00:00:00", 2.5, True)]


def journeys_of(spark, rows):
    events = clickstream(spark, rows)
    return journeys.distinct_journeys(
        journeys.session_outcomes(pipeline.kept_events(events), pipeline.purchase_rows(events), purchases(spark, LEDGER))
    )


def journeys_by_hand(rows):
    """(channels, converted, revenue) of every journey, user by user in plain order."""
    costs = {}
    for purchase_id, _, cost, confirmed in LEDGER:
        if confirmed:
            costs.setdefault(purchase_id, []).append(cost or 0)
    parsed = []
    for user, event, time, kind, payload in rows:
        value = payload.split('": "') if payload else None
        channel = value[-1].removesuffix('"}}') if kind == "app_open" and len(value) > 2 else None
        parsed.append((user, event, time, kind, "c1" if kind == "app_open" else None, channel, value[1].removesuffix('"}}') if kind == "purchase" else None))
    as_time = [(r[0], r[1], None if r[2] is None else datetime.datetime.fromisoformat(r[2]), *r[3:]) for r in parsed]
    sessions, paid = {}, {}
    for row in brute.assign(as_time):
        if row[3] == "app_open":
            sessions[row[7]] = (row[0], row[2] is not None, row[2] or datetime.datetime.min, row[1], row[5] or "")
        elif row[6] in costs and row[7]:
            paid.setdefault(row[7], []).extend(costs[row[6]])
    out, channels, user = [], [], None
    for session, row in sorted(sessions.items(), key=lambda x: x[1]):
        if row[0] != user and channels:
            out.append((tuple(channels), False, 0))
            channels = []
        user = row[0]
        channels.append(row[4])
        if session in paid:
            out.append((tuple(channels), True, sum(paid[session])))
            channels = []
    return out + ([(tuple(channels), False, 0)] if channels else [])


@pytest.mark.parametrize("seed", [1, 2])
def test_paths_and_credit_equal_a_walk_through_all_users(spark, seed):
    rows = made_up_events(seed)
    expected = {}
    for channels, converted, revenue in journeys_by_hand(rows):
        total = expected.setdefault(" > ".join(channels), [0, 0, 0.0])
        total[0], total[1], total[2] = total[0] + 1, total[1] + converted, total[2] + revenue
    found = journeys_of(spark, rows).persist()
    assert {r.path: [r.journeys, r.conversions, r.revenue] for r in journeys.conversion_paths(found).collect()} == expected

    credit = {r.channelId: (r.removal_effect, r.conversions) for r in journeys.channel_markov_attribution(found).collect()}
    walks = journeys_by_hand(rows)
    names = sorted({c for channels, _, _ in walks for c in channels})

    def chance_without(removed):
        """Chance of a purchase from the start when steps into a channel end the journey."""
        size = len(names) + 1
        steps, bought = np.zeros((size, size)), np.zeros(size)
        leaving = np.zeros(size)
        for channels, converted, _ in walks:
            places = [0, *(names.index(c) + 1 for c in channels)]
            for a, b in zip(places, places[1:]):
                leaving[a] += 1
                if b == 0 or names[b - 1] != removed:
                    steps[a, b] += 1
            leaving[places[-1]] += 1
            bought[places[-1]] += converted
        leaving = np.maximum(leaving, 1)
        return np.linalg.solve(np.eye(size) - steps / leaving[:, None], bought / leaving)[0]

    whole, converted = chance_without(None), sum(w[1] for w in walks)
    assert whole == pytest.approx(converted / len(walks))
    effects = {name: 1 - chance_without(name) / whole for name in names}
    assert set(credit) == set(names)
    for name in names:
        assert credit[name] == pytest.approx((effects[name], converted * effects[name] / sum(effects.values())))


def test_no_conversion_and_no_events(spark):
    opens = [("u", "e1", "2025-10-01 00:00:00", "app_open", open_payload("c", "Mail"))]
    assert [tuple(r) for r in journeys.channel_markov_attribution(journeys_of(spark, opens)).collect()] == [("Mail", 0.0, 0.0)]
    assert journeys.channel_markov_attribution(journeys_of(spark, [])).collect() == []


@pytest.mark.parametrize("seed", [3, 4])
def test_daily_load_equals_counting_assigned_sessions(spark, seed):
    events = pipeline.kept_events(clickstream(spark, made_up_events(seed)))
    tagged = pipeline.tagged_events(clickstream(spark, made_up_events(seed)))
    expected = tagged.groupBy("userId", F.to_date("eventTime").alias("day")).agg(
        F.count("*").alias("events"), F.count_distinct("sessionId").alias("sessions")
    )
    load = engagement.daily_user_load(events)
    assert sorted(map(repr, load.drop("user_events").collect())) == sorted(map(repr, expected.collect()))
    assert load.groupBy("userId").agg(F.sum("events").alias("n"), F.max("user_events").alias("m")).where("n <> m").isEmpty()


def test_retention_counts_whole_weeks_from_the_first_attributed_open(spark):
    def opened(user, event, time, campaign="c1", channel="Mail"):
        return (user, event, time, "app_open", open_payload(campaign, channel))

    rows = [
        opened("a", "e1", "2025-10-01 12:00:00"),
        opened("a", "e0", "2025-10-01 12:00:00", "c0"),
        opened("a", "e2", "2025-10-08 11:59:59"),
        opened("a", "e3", "2025-10-08 12:00:00", None, None),
        opened("b", "e4", "2025-10-01 00:00:00", "c0", None),
        opened("b", "e5", "2025-10-02 00:00:00", "c0"),
        opened("c", "e6", "2025-10-02 00:00:00", "c9", None),
        opened("d", "e7", None),
    ]
    found = engagement.campaign_retention(pipeline.kept_events(clickstream(spark, rows + rows[:3])))
    assert sorted(map(tuple, found.collect())) == [("c0", 0, 2, 1.0), ("c0", 1, 1, 0.5)]


def test_merging_is_repeatable_and_takes_versions_whole(spark):
    old = [("p1", "2025-10-01 00:00:00", 5.0, True), ("p2", None, 9.0, True), ("p3", "2025-10-01 00:00:00", 1.0, False), ("p4", None, None, None)]
    new = [("p1", "2025-10-02 00:00:00", None, None), ("p2", None, 9.5, True), ("p3", "2025-10-01 00:00:00", 0.5, True), (" p3", None, 1.0, None), (None, None, 1.0, True)]
    merged = merge_purchases(purchases(spark, old), purchases(spark, new + new))
    time = datetime.datetime.fromisoformat
    expected = {
        ("p1", time("2025-10-02 00:00:00"), None, None), ("p2", None, 9.5, True),
        ("p3", time("2025-10-01 00:00:00"), 0.5, True), ("p4", None, None, None), (" p3", None, 1.0, None),
    }
    assert {tuple(r) for r in merged.collect()} == expected and merged.count() == 5
    assert {tuple(r) for r in merge_purchases(merged, purchases(spark, new)).collect()} == expected


def test_propensity_ignores_what_comes_later(spark):
    draw, rows = random.Random(6), []
    for user in range(200):
        # Users with an even number are active and buy often; the others hardly do.
        for i in range(draw.randint(8, 30) if user % 2 == 0 else draw.randint(1, 4)):
            kind = "purchase" if user % 2 == 0 and i % 3 == 0 else "app_open"
            rows.append((f"u{user}", f"e{user}-{i}", f"2025-10-{draw.randint(1, 31):02d} 10:00:00", kind, None))
    later = [(f"u{user}", f"x{user}", "2025-11-01 00:00:00", "purchase", None) for user in range(1, 230, 2)]
    cutoff = datetime.date(2025, 11, 1)
    chances = [
        {r.userId: r.probability for r in propensity.purchase_propensity(clickstream(spark, events), cutoff).collect()}
        for events in (rows, rows + later)
    ]
    assert chances[0] == pytest.approx(chances[1]) and len(chances[0]) == 200
    active = sorted(chances[0].values())[100]
    assert sum((chance >= active) == (int(user[1:]) % 2 == 0) for user, chance in chances[0].items()) > 190
    quiet = propensity.purchase_propensity(clickstream(spark, [r for r in rows if r[3] != "purchase"]), cutoff)
    assert {r.probability for r in quiet.collect()} == {0.0}
