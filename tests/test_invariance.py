"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from adpath.operators import reports
from adpath.operators.sessions import session_purchase_rows, summarize_sessions
from adpath.plans import pipeline
from adpath.sources.tables import load_clickstream, load_purchases
from tests.conftest import table_dir


def test_reports_are_the_same_for_any_partitioning(spark):
    data_dir = table_dir("odd")
    events = load_clickstream(spark, data_dir)
    ledger = load_purchases(spark, data_dir)
    results = []
    for partitions, seed in ((1, 1), (7, 2), (13, 3)):
        shuffled = events.repartition(partitions, F.rand(seed))
        attribution = pipeline.attribution(shuffled, ledger.repartition(partitions, F.rand(seed)))
        top = [tuple(r) for r in reports.top_campaigns(reports.confirmed_pairs(attribution.where("isConfirmed"))).collect()]
        channels = sorted(map(tuple, reports.top_channels(reports.channel_sessions(attribution)).collect()))
        results.append((top, channels, attribution.count()))
    assert results[0] == results[1] == results[2]


def test_rows_per_session_equal_max_one_and_purchase_ids(spark):
    data_dir = table_dir("sf0.01")
    tagged = pipeline.tagged_events(load_clickstream(spark, data_dir))
    rows = session_purchase_rows(tagged).groupBy("sessionId").count()
    expected = summarize_sessions(tagged).select(
        "sessionId", F.greatest(F.lit(1), F.size("purchaseIds")).cast("long").alias("count")
    )
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0


def test_distinct_events_equal_removing_copies_first(spark):
    from adpath.operators.quality import dedup_events

    events = load_clickstream(spark, table_dir("odd"))
    folded = pipeline.clickstream_sessions(events, distinct_events=True)
    deduped = pipeline.clickstream_sessions(dedup_events(events))
    assert folded.exceptAll(deduped).count() == 0 and deduped.exceptAll(folded).count() == 0
    assert pipeline.clickstream_sessions(events).count() > folded.count()
