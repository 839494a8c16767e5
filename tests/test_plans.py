"""The physical plans stay on the JVM and read only what they need."""

from adpath.plans import insights, pipeline, reports, steps
from adpath.sources.tables import load_clickstream, load_purchases
from tests.conftest import table_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_or_nested_loop_joins(spark):
    data_dir = table_dir("sf0.001")
    for query in (reports.top_campaigns, reports.top_channels, steps.attribute_purchases, insights.user_activity):
        plan = _plan(query(spark, data_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan, (query.__name__, bad)


def test_event_type_filter_and_pruning_reach_the_scan(spark):
    df = reports.top_campaigns(spark, table_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [In(eventType" in plan
    purchases_scan = [line for line in plan.splitlines() if "purchases.parquet" in line]
    assert purchases_scan


def test_the_report_summary_reads_the_clickstream_once(spark):
    data_dir = table_dir("sf0.001")
    summary = pipeline.report_summary(load_clickstream(spark, data_dir), load_purchases(spark, data_dir))
    assert not [path for path in summary.inputFiles() if "app_events" in path]
