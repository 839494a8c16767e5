"""Estimates stay near exact counts, and the confirmation model ranks better than chance."""

import pandas as pd
from pyspark.sql import functions as F

from adpath.plans import insights, reports, steps
from adpath.sources.tables import load_purchases
from tests.conftest import table_dir


def near(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_estimated_sessions_and_top_channels(spark):
    data_dir = table_dir("sf0.01")
    exact = {(r.campaignId, r.channelId): r.sessions for r in reports.channel_sessions(spark, data_dir).collect()}
    found = {tuple(r)[:2]: tuple(r)[2] for r in insights.approx_channel_sessions(spark, data_dir).collect()}
    assert set(found) == set(exact) and all(near(found[key], exact[key]) for key in exact)
    top = {tuple(r)[0]: tuple(r)[1] for r in insights.approx_top_channels(spark, data_dir).collect()}
    most = {c: max(n for (campaign, _), n in exact.items() if campaign == c) for c, _ in exact}
    assert set(top) == set(most) and all(near(exact[c, top[c]], most[c]) for c in top)


def test_estimated_reach(spark):
    data_dir = table_dir("sf0.01")
    opens = steps.extract_attributes(spark, data_dir).where("eventType = 'app_open' AND campaignId IS NOT NULL")
    exact = {r.campaignId: r.users for r in opens.groupBy("campaignId").agg(F.count_distinct("userId").alias("users")).collect()}
    found = {tuple(r)[0]: tuple(r)[1] for r in insights.approx_campaign_reach(spark, data_dir).collect()}
    assert set(found) == set(exact) and all(near(found[key], exact[key]) for key in exact)


def test_confirmation_model_ranks_confirmed_purchases_higher(spark):
    data_dir = table_dir("sf0.01")
    truth = load_purchases(spark, data_dir).groupBy("purchaseId").agg(F.max("isConfirmed").alias("confirmed"))
    rows: pd.DataFrame = insights.confirmation_model(spark, data_dir).join(truth, "purchaseId").toPandas()
    confirmed = rows["confirmed"].astype(bool)
    assert rows["purchaseId"].is_unique and rows["probability"].between(0, 1).all()
    ranks, n = rows["probability"].rank(), confirmed.sum()
    assert (ranks[confirmed].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) > 0.64
