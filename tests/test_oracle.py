"""Each query over the test tables equals its DuckDB statement."""

import pytest

from adpath.plans import reference_sql as sql
from adpath.plans import campaign_sql, campaigns, insights, journey_sql, journeys, ledger, quality, reports, steps
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import table_dir

CASES = [
    (steps.filter_event_types, sql.FILTER_EVENT_TYPES_SQL),
    (steps.normalize_quotes, sql.NORMALIZE_QUOTES_SQL),
    (steps.unwrap_payload, sql.UNWRAP_PAYLOAD_SQL),
    (steps.extract_attributes, sql.EXTRACT_ATTRIBUTES_SQL),
    (steps.assign_sessions, sql.ASSIGN_SESSIONS_SQL),
    (steps.summarize_sessions, sql.SUMMARIZE_SESSIONS_SQL),
    (steps.clickstream_sessions, sql.CLICKSTREAM_SESSIONS_SQL),
    (steps.attribute_purchases, sql.ATTRIBUTE_PURCHASES_SQL),
    (steps.confirmed_purchases, sql.CONFIRMED_PURCHASES_SQL),
    (reports.campaign_revenue, sql.CAMPAIGN_REVENUE_SQL),
    (reports.top_campaigns, sql.TOP_CAMPAIGNS_SQL),
    (reports.channel_sessions, sql.CHANNEL_SESSIONS_SQL),
    (reports.top_channels, sql.TOP_CHANNELS_SQL),
    (reports.revenue_by_channel, sql.REVENUE_BY_CHANNEL_SQL),
    (reports.campaign_channel_revenue, sql.CAMPAIGN_CHANNEL_REVENUE_SQL),
    (reports.campaign_revenue_share, sql.CAMPAIGN_REVENUE_SHARE_SQL),
    (reports.campaign_revenue_rank, sql.CAMPAIGN_REVENUE_RANK_SQL),
    (reports.campaign_channel_rollup, sql.CAMPAIGN_CHANNEL_ROLLUP_SQL),
    (reports.top_channel_by_revenue, sql.TOP_CHANNEL_BY_REVENUE_SQL),
    (reports.top_campaigns_per_channel, sql.TOP_CAMPAIGNS_PER_CHANNEL_SQL),
    (steps.parse_attribute_map, sql.PARSE_ATTRIBUTE_MAP_SQL),
    (quality.attribute_key_profile, sql.ATTRIBUTE_KEY_PROFILE_SQL),
    (quality.attribute_parse_failures, sql.ATTRIBUTE_PARSE_FAILURES_SQL),
    (quality.half_attributed_opens, sql.HALF_ATTRIBUTED_OPENS_SQL),
    (quality.duplicate_event_rows, sql.DUPLICATE_EVENT_ROWS_SQL),
    (quality.dedup_events, sql.DEDUP_EVENTS_SQL),
    (quality.dedup_purchases, sql.DEDUP_PURCHASES_SQL),
    (quality.purchase_corrections, sql.PURCHASE_CORRECTIONS_SQL),
    (quality.dangling_purchase_ids, sql.DANGLING_PURCHASE_IDS_SQL),
    (quality.unreferenced_purchases, sql.UNREFERENCED_PURCHASES_SQL),
    (quality.repeated_purchase_references, sql.REPEATED_PURCHASE_REFERENCES_SQL),
    (quality.orphan_purchase_events, sql.ORPHAN_PURCHASE_EVENTS_SQL),
    (quality.event_type_profile, sql.EVENT_TYPE_PROFILE_SQL),
    (quality.top_users_by_events, sql.TOP_USERS_BY_EVENTS_SQL),
    (quality.purchase_time_skew, sql.PURCHASE_TIME_SKEW_SQL),
    (quality.campaigns_without_revenue, sql.CAMPAIGNS_WITHOUT_REVENUE_SQL),
    (insights.campaign_order_value, sql.CAMPAIGN_ORDER_VALUE_SQL),
    (insights.daily_campaign_revenue, sql.DAILY_CAMPAIGN_REVENUE_SQL),
    (insights.cumulative_daily_revenue, sql.CUMULATIVE_DAILY_REVENUE_SQL),
    (insights.hourly_channel_opens, sql.HOURLY_CHANNEL_OPENS_SQL),
    (insights.session_durations, sql.SESSION_DURATIONS_SQL),
    (insights.user_activity, sql.USER_ACTIVITY_SQL),
    (insights.first_touch_revenue, sql.FIRST_TOUCH_REVENUE_SQL),
    (insights.user_purchase_gaps, sql.USER_PURCHASE_GAPS_SQL),
    (insights.channel_session_pivot, sql.CHANNEL_SESSION_PIVOT_SQL),
    (insights.campaign_switching_users, sql.CAMPAIGN_SWITCHING_USERS_SQL),
    (insights.channel_overlap, sql.CHANNEL_OVERLAP_SQL),
    (insights.unattributed_revenue, sql.UNATTRIBUTED_REVENUE_SQL),
    (insights.campaign_funnel, sql.CAMPAIGN_FUNNEL_SQL),
    (ledger.purchase_feed_ingest, sql.PURCHASE_FEED_INGEST_SQL),
    (ledger.feed_inclusive_top_campaigns, sql.FEED_INCLUSIVE_TOP_CAMPAIGNS_SQL),
    (ledger.clean_report_job, sql.CLEAN_REPORT_JOB_SQL),
    (ledger.purchase_ledger_merge, journey_sql.PURCHASE_LEDGER_MERGE_SQL),
    (journeys.conversion_paths, journey_sql.CONVERSION_PATHS_SQL),
    (journeys.campaign_retention, journey_sql.CAMPAIGN_RETENTION_SQL),
    (journeys.abandoned_carts, journey_sql.ABANDONED_CARTS_SQL),
    (journeys.hot_user_session_balance, journey_sql.HOT_USER_SESSION_BALANCE_SQL),
    (campaigns.channel_conversion_export, campaign_sql.CHANNEL_CONVERSION_EXPORT_SQL),
    (campaigns.customer_rfm_scores, campaign_sql.CUSTOMER_RFM_SCORES_SQL),
    (campaigns.time_to_first_purchase, campaign_sql.TIME_TO_FIRST_PURCHASE_SQL),
    (campaigns.campaign_traffic_alerts, campaign_sql.CAMPAIGN_TRAFFIC_ALERTS_SQL),
]
RANKED = (reports.top_campaigns, ledger.feed_inclusive_top_campaigns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_statement(spark, folder, query, statement):
    data_dir = table_dir(folder)
    actual = spark_rows(query(spark, data_dir))
    expected = duck_rows(duck(data_dir), statement)
    assert_same_rows(actual, expected, ordered=query in RANKED)
