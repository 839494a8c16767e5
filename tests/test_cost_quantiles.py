import collections
import math

import pytest
from pyspark.sql import functions as F

from adpath.operators.approx import approx_cost_quantiles
from adpath.operators.attribution import attribute_purchases, confirmed_purchases, confirmed_revenue_pairs
from adpath.plans import insights, pipeline
from tests.conftest import table_dir
from tests.rows import purchases

ROWS = "sessionId string, campaignId string, channelId string, purchaseId string"


def _expected(confirmed_rows):
    """Brute force: every priced confirmed row listed, costs sorted, positions ceil(q * n)."""
    costs = collections.defaultdict(list)
    for row in confirmed_rows:
        if row["billingCost"] is not None:
            costs[row["campaignId"]].append(row["billingCost"])
    out = {}
    for campaign, values in costs.items():
        values.sort()
        n = len(values)
        out[campaign] = (n, values[math.ceil(n / 2) - 1], values[math.ceil(9 * n / 10) - 1])
    return out


def _result(frame):
    return {r["campaignId"]: (r["orders"], r["p50"], r["p90"]) for r in frame.collect()}


def test_repeats_on_both_sides_weigh_without_rows(spark):
    # p1 is named three times and billed twice, so it stands for six confirmed rows.
    rows = spark.createDataFrame([
        ("s1", "c1", "ch1", "p1"), ("s1", "c1", "ch1", "p1"), ("s2", "c1", "ch2", "p1"),
        ("s2", "c1", "ch2", "p2"), ("s3", "c1", "ch1", "p3"), ("s3", "c1", "ch1", "p4"),
        ("s4", "c2", "ch1", "p5"), ("s4", "c2", "ch1", None), (None, "", "", "p2"),
        ("s5", "c3", "ch1", "p6"),
    ], ROWS)
    ledger = purchases(spark, [
        ("p1", "2000-01-01 10:00:00", 10.0, True),
        ("p1", "2000-01-01 10:00:00", 10.0, True),
        ("p2", "2000-01-02 10:00:00", 99.5, True),
        ("p3", "2000-01-03 10:00:00", None, True),
        ("p4", "2000-01-04 10:00:00", 1.25, True),
        ("p4", "2000-01-05 10:00:00", 500.0, False),
        ("p5", "2000-01-06 10:00:00", 7.0, True),
        ("p6", "2000-01-07 10:00:00", None, True),
    ])
    priced = confirmed_revenue_pairs(rows, ledger, by=("campaignId",), ledger_by={"billingCost": F.col("billingCost")})
    got = _result(approx_cost_quantiles(priced))
    assert got == _expected(confirmed_purchases(attribute_purchases(rows, ledger)).collect())
    assert got["c1"] == (8, 10.0, 99.5)
    assert got[""] == (1, 99.5, 99.5)
    assert "c3" not in got


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_match_the_sorted_confirmed_rows(spark, folder):
    data_dir = table_dir(folder)
    expected = _expected(pipeline.load_confirmed(spark, data_dir).collect())
    got = _result(insights.approx_cost_quantiles(spark, data_dir))
    assert got == expected
    for campaign, (n, p50, p90) in got.items():
        assert n > 0 and p50 <= p90
