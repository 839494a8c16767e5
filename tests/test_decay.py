"""Credit by time decay compared with a comparison of all purchases and opens."""

import datetime
import random

import pytest

from adpath.operators.decay import time_decay_attribution
from adpath.plans import journey_sql, journeys, pipeline
from tests.compare import duck
from tests.conftest import table_dir
from tests.rows import clickstream, open_payload, purchase_payload, purchases

START = datetime.datetime(2025, 1, 1)
WINDOW = datetime.timedelta(hours=720)


def credit_by_hand(opens, sales, costs):
    """Opens are (user, event, time, channel), sales (user, time, purchase id)."""
    out = {}
    for user, sold, purchase in sales:
        for cost in costs.get(purchase, []):
            seen = {o for o in opens if o[0] == user and sold - WINDOW <= o[2] <= sold}
            weights = {o: 2 ** (-(sold - o[2]) / datetime.timedelta(days=7)) for o in seen}
            for key, share in [(("c", o[3]), w / sum(weights.values())) for o, w in weights.items()] or [(("", ""), 1)]:
                total = out.setdefault(key, [0, 0])
                total[0], total[1] = total[0] + share, total[1] + share * cost
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_shares_equal_those_of_all_pairs(spark, seed):
    draw = random.Random(seed)
    ledger = [(f"p{i}", None, (i + 0.5) if i % 9 else None, i % 3 > 0) for i in range(30)] + [("p4", None, 1.0, True)]
    costs = {}
    for purchase, _, cost, confirmed in ledger:
        if confirmed and cost is not None:
            costs.setdefault(purchase, []).append(cost)
    opens, sales, rows = [], [], []
    for i in range(300):
        # Whole windows apart, give or take a second, so that many pairs stand at the window's ends.
        time = START + draw.randint(0, 3) * WINDOW + datetime.timedelta(hours=draw.choice([0, 1, 5, 400]), seconds=draw.randint(-1, 1))
        user = f"u{draw.randint(0, 3)}"
        if draw.random() < 0.5:
            channel = draw.choice(["Mail", "Search"])
            opens.append((user, f"e{i}", time, channel))
            rows.append((user, f"e{i}", str(time), "app_open", open_payload("c", channel)))
        else:
            sales.append((user, time, f"p{draw.randrange(40)}"))
            rows.append((user, f"e{i}", str(time), "purchase", purchase_payload(sales[-1][2])))
    copies = [row for row in rows if row[3] == "app_open"][:5]
    odd = [("u0", "x1", None, "app_open", open_payload("c", "Mail")), ("u0", "x2", str(START), "app_open", open_payload("c")), ("u9", "x3", None, "purchase", purchase_payload("p4"))]
    events = pipeline.kept_events(clickstream(spark, rows + copies + odd))
    found = {(r.campaignId, r.channelId): [r.sales, r.revenue] for r in time_decay_attribution(events, purchases(spark, ledger)).collect()}
    expected = credit_by_hand(opens, sales, costs)
    assert set(found) == set(expected)
    for key, value in expected.items():
        assert found[key] == pytest.approx(value, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_statement(spark, folder):
    data_dir = table_dir(folder)
    expected = {row[:2]: row[2:] for row in duck(data_dir).execute(journey_sql.TIME_DECAY_ATTRIBUTION_SQL).fetchall()}
    found = {tuple(row)[:2]: tuple(row)[2:] for row in journeys.time_decay_attribution(spark, data_dir).collect()}
    assert set(found) == set(expected)
    assert all(found[key] == pytest.approx(expected[key], rel=1e-9) for key in expected)
