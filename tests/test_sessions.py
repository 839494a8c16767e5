import collections
import datetime
import random

import pytest

from adpath.operators import sessions
from adpath.operators.events import extract_attributes
from adpath.operators.insights import user_purchase_gaps
from adpath.plans import pipeline
from tests import brute
from tests.rows import clickstream, open_payload, purchase_payload

EXTRACTED = "userId string, eventId string, eventTime timestamp, eventType string, " \
            "campaignId string, channelId string, purchaseId string"


def test_session_ids_from_unordered_input(spark):
    rows = [
        ("ann", "close", "2025-10-04 09:10:00", "app_close", None),
        ("ann", "second", "2025-10-04 09:00:00", "app_open", None),
        ("ann", "early", "2025-10-04 07:00:00", "purchase", None),
        ("ann", "buy", "2025-10-04 08:05:00", "purchase", None),
        ("ann", "first", "2025-10-04 08:00:00", "app_open", None),
    ]
    tagged = sessions.assign_sessions(extract_attributes(clickstream(spark, rows)))
    assert {r.eventId: r.sessionId for r in tagged.collect()} == {
        "early": None, "first": "sfirst", "buy": "sfirst", "second": "ssecond", "close": "ssecond"}


def test_end_to_end_session_rows(spark):
    rows = [
        ("u1", "e01", "2024-03-01 09:00:00", "app_open", open_payload("spring", "mail")),
        ("u1", "e02", "2024-03-01 09:01:00", "view", None),
        ("u1", "e03", "2024-03-01 09:02:00", "purchase", "{{“purchase_id”: “p1”}}"),
        ("u1", "e04", "2024-03-01 09:03:00", "app_close", None),
        ("u1", "e05", "2024-03-01 09:04:00", "purchase", purchase_payload("p2")),
        ("u2", "e06", "2024-03-01 08:00:00", "purchase", purchase_payload("p3")),
        ("u2", "e07", "2024-03-01 10:00:00", "purchase", purchase_payload("p4")),
        ("u2", "e08", "2024-03-01 10:00:00", "app_open", open_payload("autumn", "video")),
        ("u2", "e09", "2024-03-01 10:05:00", "purchase", purchase_payload("p5")),
        ("u3", "e10", "2024-03-01 11:00:00", "app_open", open_payload("autumn", "search")),
        ("u4", "e11", "2024-03-01 12:00:00", "app_open", open_payload("spring")),
        ("u4", "e12", "2024-03-01 12:01:00", "purchase", purchase_payload("p404")),
    ]
    out = sorted(pipeline.clickstream_sessions(clickstream(spark, rows)).collect(), key=repr)
    assert sorted(map(tuple, out), key=repr) == sorted([
        ("se01", "spring", "mail", "p1"),
        ("se01", "spring", "mail", "p2"),
        (None, "", "", "p3"),
        ("se08", "autumn", "video", "p4"),
        ("se08", "autumn", "video", "p5"),
        ("se10", "autumn", "search", None),
        ("se11", "", "", "p404"),
    ], key=repr)


def _random_events(seed, n=160):
    rng = random.Random(seed)
    users = ["hot"] * 6 + ["a", "b", "c", "d"]
    base = datetime.datetime(2025, 10, 1)
    rows = []
    for i in range(n):
        user = rng.choice(users)
        time = None if rng.random() < 0.05 else base + datetime.timedelta(seconds=rng.randrange(0, 4000, 7))
        kind = rng.choice(["app_open", "app_open", "purchase", "purchase", "app_close"])
        campaign = rng.choice(["c1", "c2", None]) if kind == "app_open" else None
        channel = rng.choice(["x", "y", None]) if kind == "app_open" else None
        purchase = rng.choice(["p1", "p2", "p3", None]) if kind == "purchase" else None
        rows.append((user, f"e{i:04d}", time, kind, campaign, channel, purchase))
    # Re-sent copies and equal-time events, as the clickstream has them.
    rows += [rows[3], rows[10], rows[10]]
    rows.append(("hot", "e9999", rows[5][2], "app_open", "c9", "z", None))
    return rows


def _with_resent_events(seed):
    rows = _random_events(seed)
    # A re-sent purchase and a re-sent open of the hot user, many times over.
    at = datetime.datetime(2025, 10, 1, 0, 30)
    rows += [("hot", "e8000", at, "purchase", None, None, "p1")] * 40
    rows += [("hot", "e8001", at, "app_open", "c7", "w", None)] * 25
    rows += [("hot", "e8002", None, "purchase", None, None, "p2")] * 9
    return rows


def _counted(rows):
    return collections.Counter(map(tuple, rows))


@pytest.mark.parametrize("rows", [*map(_random_events, (1, 2, 3)), *map(_with_resent_events, (4, 5))])
def test_sessions_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, EXTRACTED).repartition(3)
    tagged = sessions.tag_sessions(df)
    expected = brute.assign(rows)
    assert _counted(tagged.select(*df.columns, "sessionId").collect()) == _counted(expected)
    assert _counted(sessions.session_purchase_rows(tagged).collect()) == _counted(brute.session_rows(expected))


def test_purchase_gaps_match_brute_force(spark):
    rows = _with_resent_events(6)
    expected, by_user = collections.Counter(), {}
    for user, event, time, kind, *_ in rows:
        if kind == "purchase" and time:
            by_user.setdefault(user, []).append((time, event))
    for user, purchases in by_user.items():
        before = None
        for time, event in sorted(purchases):
            gap = None if before is None else int((time - before).total_seconds())
            expected[(user, event, time, before, gap)] += 1
            before = time
    assert _counted(user_purchase_gaps(spark.createDataFrame(rows, EXTRACTED).repartition(3)).collect()) == expected


def test_planning_sessions_starts_no_job(spark):
    context = spark.sparkContext
    events = spark.createDataFrame(_random_events(7), EXTRACTED)
    context.setJobGroup("planning", "session plan")
    sessions.session_purchase_rows(sessions.tag_sessions(events)).schema
    assert not context.statusTracker().getJobIdsForGroup("planning")
    context.setJobGroup("tests", "other tests")


def test_summary_sorts_ids_and_keeps_repeats(spark):
    rows = [
        ("u", "o1", datetime.datetime(2024, 1, 1, 0, 0, 0), "app_open", "c", "h", None),
        ("u", "p1", datetime.datetime(2024, 1, 1, 0, 0, 1), "purchase", None, None, "pb"),
        ("u", "p2", datetime.datetime(2024, 1, 1, 0, 0, 2), "purchase", None, None, "pa"),
        ("u", "p3", datetime.datetime(2024, 1, 1, 0, 0, 3), "purchase", None, None, "pb"),
        ("u", "o2", datetime.datetime(2024, 1, 1, 0, 0, 4), "app_open", "c", None, None),
    ]
    tagged = sessions.tag_sessions(spark.createDataFrame(rows, EXTRACTED))
    out = {r.sessionId: (r.campaignId, r.channelId, r.purchaseIds) for r in sessions.summarize_sessions(tagged).collect()}
    assert out == {"so1": ("c", "h", ["pa", "pb", "pb"]), "so2": ("", "", [])}
