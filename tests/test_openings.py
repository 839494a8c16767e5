"""Session counts read from opening events equal those of the session rows."""

import os

import pytest
from pyspark.sql import functions as F

from adpath.operators.events import parse_attribute_map
from adpath.operators.reports import channel_sessions
from adpath.plans import pipeline
from adpath.sources.tables import load_clickstream


@pytest.mark.parametrize("only", ["true", "eventType <> 'app_open' or attributes like '%campaign%channel%'", "eventType = 'purchase'"])
def test_openings_count_like_session_rows(spark, only):
    events = load_clickstream(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).where(only)
    expected = channel_sessions(pipeline.clickstream_sessions(events))
    got = channel_sessions(pipeline.opened_sessions(events))
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_openings_need_no_window(spark):
    events = load_clickstream(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = channel_sessions(pipeline.opened_sessions(events))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_a_repeated_key_gives_one_row_with_its_first_value(spark):
    rows = spark.range(1).select(F.lit("e1").alias("eventId"), F.lit('{{"a": "x", "b": null, "a": "y"}}').alias("attributes"))
    assert sorted(map(tuple, parse_attribute_map(rows).collect())) == [("e1", "a", "x"), ("e1", "b", None)]
