import os

from pyspark.sql import functions as F

from adpath.plans import pipeline
from adpath.operators import reports
from adpath.sources.schemas import CLICKSTREAM_SCHEMA
from adpath.sources.tables import load_clickstream, load_purchases
from adpath.streaming import attribution as stream
from adpath.streaming.sources import clickstream_stream
from tests.conftest import table_dir


def _land_in_batches(spark, events, folder, files):
    # Rows dealt at random into files, so late rows arrive in later batches.
    events.repartition(files, F.floor(F.rand(11) * files)).write.mode("overwrite").parquet(folder)


def test_stream_equals_batch_and_survives_a_replayed_batch(spark, scratch_dir):
    data_dir = table_dir("sf0.001")
    events = load_clickstream(spark, data_dir)
    purchases = load_purchases(spark, data_dir)
    landing = os.path.join(scratch_dir, "landing")
    _land_in_batches(spark, events, landing, 3)
    state = os.path.join(scratch_dir, "state")
    query = stream.start_attribution_stream(
        clickstream_stream(spark, landing, 1), purchases, state, os.path.join(scratch_dir, "checkpoint"), buckets=4
    )
    query.awaitTermination()

    # Replaying a batch (as after a failure) rewrites the same partitions.
    last = spark.read.parquet(os.path.join(state, "events")).agg(F.max("_batch")).first()[0]
    copy = os.path.join(scratch_dir, "replay")
    spark.read.parquet(os.path.join(state, "events", f"_batch={last}")).drop("_bucket").write.parquet(copy)
    replay = spark.read.parquet(copy)
    stream.process_batch(replay.select(*CLICKSTREAM_SCHEMA.fieldNames()), last, purchases, stream.AttributionState(state), 4)

    # Events of other types can't change a session, so they aren't kept.
    kept = {row.eventType for row in spark.read.parquet(os.path.join(state, "events")).select("eventType").distinct().collect()}
    assert kept == {"app_open", "app_close", "purchase"}

    expected = pipeline.attribution(events, purchases)
    got = stream.read_attribution(spark, state)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    revenue = stream.read_campaign_revenue(spark, state)
    batch_revenue = reports.campaign_revenue(reports.confirmed_pairs(expected.where("isConfirmed")))
    assert revenue.exceptAll(batch_revenue).count() == 0 and batch_revenue.exceptAll(revenue).count() == 0


def _shuffled_rows(node):
    own = node.metrics().get("shuffleRecordsWritten").get().value() if node.nodeName() == "Exchange" else 0
    return own + sum(_shuffled_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_summary_shuffles_no_ids_of_sessions_without_purchases(spark):
    # Made-up rows: 1,000 sessions without purchases, and two with purchases, one of them with two rows.
    rows = spark.range(1003).selectExpr(
        "0 AS _bucket",
        "'c' AS campaignId",
        "'h' AS channelId",
        "concat('s', if(id = 1002, 1001, id)) AS sessionId",
        "id >= 1000 AS _names_purchase",
        "id = 1001 AS isConfirmed",
        "if(id >= 1001, 2.5D, NULL) AS billingCost",
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        summary = stream.summarize_attribution(rows)
        got = [(float(r._exact), r._confirmed, r.sessions) for r in summary.collect()]
        shuffled = _shuffled_rows(summary._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == [(2.5, 1, 1002)]
    assert 0 < shuffled < 50


def test_hourly_opens_stream_counts_late_rows(spark, scratch_dir):
    from adpath.plans import insights
    from adpath.streaming import counts

    data_dir = table_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    _land_in_batches(spark, load_clickstream(spark, data_dir), landing, 3)
    out = os.path.join(scratch_dir, "opens")
    for _ in range(2):
        query = counts.start_hourly_opens_stream(
            clickstream_stream(spark, landing, 1), out, os.path.join(scratch_dir, "checkpoint")
        )
        query.awaitTermination()
    got = counts.read_hourly_opens(spark, out)
    expected = insights.hourly_channel_opens(spark, data_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_feed_stream_types_and_quarantines_every_row_once(spark, scratch_dir):
    from adpath.plans import ledger
    from adpath.sources.tables import load_purchase_feed
    from adpath.streaming import counts
    from adpath.streaming.sources import purchase_feed_stream

    data_dir = table_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    _land_in_batches(spark, load_purchase_feed(spark, data_dir), landing, 4)
    typed, quarantine = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "quarantine")
    query = counts.start_feed_ingest_stream(
        purchase_feed_stream(spark, landing, 2), typed, quarantine, os.path.join(scratch_dir, "checkpoint")
    )
    query.awaitTermination()
    got = counts.read_typed_feed(spark, typed)
    expected = ledger.purchase_feed_ingest(spark, data_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    bad = counts.read_quarantine(spark, quarantine)
    expected_bad = ledger.purchase_feed_quarantine(spark, data_dir)
    assert bad.exceptAll(expected_bad).count() == 0 and expected_bad.exceptAll(bad).count() == 0


def test_profiles_follow_the_stream_and_a_batch_touches_its_users_only(spark, scratch_dir):
    from adpath.plans.journey_sql import USER_PROFILES_SQL
    from adpath.streaming import profiles
    from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

    data_dir = table_dir("odd")
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    events = load_clickstream(spark, data_dir)
    _land_in_batches(spark, events, landing, 3)
    query = profiles.start_profile_stream(clickstream_stream(spark, landing, 1), state, os.path.join(scratch_dir, "checkpoint"), buckets=4)
    query.awaitTermination()
    expected = duck_rows(duck(data_dir), USER_PROFILES_SQL)
    assert_same_rows(spark_rows(profiles.read_profiles(spark, state)), expected)

    # Events that arrive again change nothing, also when their batch is repeated.
    user = events.first().userId
    for _ in range(2):
        profiles.update_profiles(events.where(F.col("userId") == user), 77, state, 4)
    assert_same_rows(spark_rows(profiles.read_profiles(spark, state)), expected)
    written = spark.read.parquet(os.path.join(state, "profiles")).where("_batch = 77").collect()
    assert [row.userId for row in written] == [user]
    profiles.update_profiles(events.limit(0), 78, state, 4)
    assert_same_rows(spark_rows(profiles.read_profiles(spark, state)), expected)
