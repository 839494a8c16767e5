"""DuckDB statements of the attribution and its reports, used as test oracles.

Each constant is a complete query over views named after the tables
(``app_events``, ``purchases``, ``purchase_feed``). They state the results
the Spark plans must return, in plain SQL, independent of how Spark computes
them. Timestamps are compared in UTC.
"""

# The shared chain: kept events, parsed ids, sessions, session rows, attribution.
# {events} and {ledger} name the clickstream and ledger relations it reads.
ATTRIBUTION_TEMPLATE = r"""
WITH {inputs}kept AS (
  SELECT userId, eventId, eventTime, eventType, attributes FROM {events}
  WHERE eventType IN ('app_open', 'app_close', 'purchase')
), unwrapped AS (
  SELECT *, regexp_extract(translate(attributes, '“”', '""'), '(?s)\{(.*)\}', 1) AS payload
  FROM kept
), parsed AS (
  SELECT userId, eventId, eventTime, eventType,
    CASE WHEN ok THEN json_extract_string(payload, '$.campaign_id') END AS campaignId,
    CASE WHEN ok THEN json_extract_string(payload, '$.channel_id') END AS channelId,
    CASE WHEN ok THEN json_extract_string(payload, '$.purchase_id') END AS purchaseId
  FROM (SELECT *, coalesce(try(json_type(payload)) = 'OBJECT', false) AS ok FROM unwrapped)
), tagged AS (
  SELECT *, 's' || last_value(CASE WHEN eventType = 'app_open' THEN eventId END IGNORE NULLS)
    OVER (PARTITION BY userId
          ORDER BY eventTime ASC NULLS FIRST, eventType <> 'app_open', eventId ASC NULLS FIRST
          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sessionId
  FROM parsed
), heads AS (
  SELECT sessionId, max({'c': campaignId, 'h': channelId}) FILTER (
    WHERE eventType = 'app_open' AND campaignId IS NOT NULL AND channelId IS NOT NULL) AS t
  FROM tagged GROUP BY sessionId
), session_rows AS (
  SELECT h.sessionId, coalesce(h.t.c, '') AS campaignId, coalesce(h.t.h, '') AS channelId,
    p.purchaseId
  FROM heads h LEFT JOIN (SELECT sessionId, purchaseId FROM tagged
                          WHERE eventType = 'purchase' AND purchaseId IS NOT NULL) p
    ON h.sessionId IS NOT DISTINCT FROM p.sessionId
), attribution AS (
  SELECT l.purchaseId, l.purchaseTime, l.billingCost, l.isConfirmed,
    s.sessionId, s.campaignId, s.channelId
  FROM session_rows s LEFT JOIN {ledger} l ON s.purchaseId = l.purchaseId
), confirmed AS (
  SELECT * FROM attribution WHERE isConfirmed
), campaign_revenue AS (
  SELECT campaignId, sum(CAST(billingCost AS DECIMAL(28, 6))) AS exact,
    CAST(sum(CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue
  FROM confirmed GROUP BY campaignId
), channel_sessions AS (
  SELECT campaignId, channelId, count(DISTINCT sessionId) AS sessions
  FROM attribution GROUP BY campaignId, channelId
), pair_revenue AS (
  SELECT campaignId, channelId,
    CAST(sum(CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue
  FROM confirmed GROUP BY campaignId, channelId
)
"""


def attribution_ctes(events: str = "app_events", ledger: str = "purchases", inputs: str = "") -> str:
    """The shared chain over the given relations; ``inputs`` adds leading CTEs."""
    return (
        ATTRIBUTION_TEMPLATE.replace("{inputs}", inputs)
        .replace("{events}", events)
        .replace("{ledger}", ledger)
    )


ATTRIBUTION_CTES = attribution_ctes()

FILTER_EVENT_TYPES_SQL = ATTRIBUTION_CTES + "SELECT * FROM kept"

NORMALIZE_QUOTES_SQL = """
SELECT userId, eventId, eventTime, eventType, translate(attributes, '“”', '""') AS attrs
FROM app_events
"""

UNWRAP_PAYLOAD_SQL = r"""
SELECT eventId, regexp_extract(translate(attributes, '“”', '""'), '(?s)\{(.*)\}', 1) AS payload
FROM app_events
"""

EXTRACT_ATTRIBUTES_SQL = ATTRIBUTION_CTES + "SELECT * FROM parsed"

ASSIGN_SESSIONS_SQL = ATTRIBUTION_CTES + "SELECT * FROM tagged"

SUMMARIZE_SESSIONS_SQL = ATTRIBUTION_CTES + """
SELECT h.sessionId, coalesce(h.t.c, '') AS campaignId, coalesce(h.t.h, '') AS channelId,
  coalesce(list_sort(p.ids), []) AS purchaseIds
FROM heads h LEFT JOIN (
  SELECT sessionId, list(purchaseId) AS ids FROM tagged
  WHERE eventType = 'purchase' AND purchaseId IS NOT NULL GROUP BY sessionId) p
ON h.sessionId IS NOT DISTINCT FROM p.sessionId
"""

CLICKSTREAM_SESSIONS_SQL = ATTRIBUTION_CTES + "SELECT * FROM session_rows"

ATTRIBUTE_PURCHASES_SQL = ATTRIBUTION_CTES + "SELECT * FROM attribution"

CONFIRMED_PURCHASES_SQL = ATTRIBUTION_CTES + "SELECT * FROM confirmed"

CAMPAIGN_REVENUE_SQL = ATTRIBUTION_CTES + "SELECT campaignId, revenue FROM campaign_revenue"

TOP_CAMPAIGNS_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, revenue FROM campaign_revenue
ORDER BY exact DESC NULLS LAST, campaignId ASC LIMIT 10
"""

CHANNEL_SESSIONS_SQL = ATTRIBUTION_CTES + "SELECT * FROM channel_sessions"

TOP_CHANNELS_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, channelId AS topChannel FROM channel_sessions
QUALIFY row_number() OVER (PARTITION BY campaignId ORDER BY sessions DESC, channelId) = 1
"""

REVENUE_BY_CHANNEL_SQL = ATTRIBUTION_CTES + """
SELECT channelId, CAST(sum(CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue,
  count(billingCost) AS orders
FROM confirmed GROUP BY channelId
"""

CAMPAIGN_CHANNEL_REVENUE_SQL = ATTRIBUTION_CTES + "SELECT * FROM pair_revenue"

CAMPAIGN_REVENUE_SHARE_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, revenue,
  CAST(CASE WHEN sum(exact) OVER () <> 0 THEN exact / sum(exact) OVER () END AS DOUBLE) AS share
FROM campaign_revenue
"""

CAMPAIGN_REVENUE_RANK_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, revenue, CAST(dense_rank() OVER (ORDER BY exact DESC NULLS LAST) AS INTEGER) AS rank
FROM campaign_revenue
"""

CAMPAIGN_CHANNEL_ROLLUP_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, channelId, CAST(sum(CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue
FROM confirmed GROUP BY ROLLUP (campaignId, channelId)
"""

TOP_CHANNEL_BY_REVENUE_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, channelId AS topChannel, revenue FROM pair_revenue
QUALIFY row_number() OVER (PARTITION BY campaignId ORDER BY revenue DESC NULLS LAST, channelId) = 1
"""

TOP_CAMPAIGNS_PER_CHANNEL_SQL = ATTRIBUTION_CTES + """
SELECT channelId, CAST(rank AS INTEGER) AS rank, campaignId, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY channelId
                               ORDER BY revenue DESC NULLS LAST, campaignId) AS rank
  FROM pair_revenue) WHERE rank <= 3
"""

# Payload-level statements: maps of every event.
PAYLOADS_CTES = r"""
WITH payloads AS (
  SELECT *, regexp_extract(translate(attributes, '“”', '""'), '(?s)\{(.*)\}', 1) AS payload
  FROM app_events
), mapped AS (
  SELECT *, coalesce(try(json_type(payload)) = 'OBJECT', false) AS has_map FROM payloads
)
"""

PARSE_ATTRIBUTE_MAP_SQL = PAYLOADS_CTES + """
SELECT m.eventId, e.key AS key,
  CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END AS value
FROM mapped m, json_each(m.payload) e
WHERE m.has_map
"""

ATTRIBUTE_KEY_PROFILE_SQL = PAYLOADS_CTES + """
SELECT m.eventType, e.key AS key, count(*) AS events, count(*) FILTER (WHERE e.type = 'NULL') AS null_values
FROM mapped m, json_each(m.payload) e
WHERE m.has_map
GROUP BY m.eventType, e.key
"""

ATTRIBUTE_PARSE_FAILURES_SQL = PAYLOADS_CTES + """
SELECT userId, eventId, eventTime, eventType, attributes,
  CASE WHEN payload = '' THEN 'no_braces' ELSE 'not_object' END AS reason
FROM mapped
WHERE eventType IN ('app_open', 'app_close', 'purchase') AND attributes IS NOT NULL AND attributes <> ''
  AND NOT has_map
"""

HALF_ATTRIBUTED_OPENS_SQL = PAYLOADS_CTES + """
SELECT userId, eventId, eventTime, campaignId, channelId FROM (
  SELECT *, json_extract_string(payload, '$.campaign_id') AS campaignId,
    json_extract_string(payload, '$.channel_id') AS channelId
  FROM mapped WHERE has_map AND eventType = 'app_open')
WHERE campaignId IS NULL OR channelId IS NULL
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT eventId, count(*) AS copies FROM app_events GROUP BY eventId HAVING count(*) > 1
"""

DEDUP_EVENTS_SQL = """
SELECT DISTINCT userId, eventId, eventTime, eventType, attributes FROM app_events
"""

DEDUP_PURCHASES_SQL = """
SELECT DISTINCT purchaseId, purchaseTime, billingCost, isConfirmed FROM purchases
"""

PURCHASE_CORRECTIONS_SQL = """
SELECT purchaseId, count(*) AS rows,
  count(DISTINCT (purchaseId, purchaseTime, billingCost, isConfirmed)) AS versions,
  count(*) FILTER (WHERE isConfirmed) AS confirmed,
  min(billingCost) AS min_cost, max(billingCost) AS max_cost
FROM purchases GROUP BY purchaseId
HAVING count(DISTINCT (purchaseId, purchaseTime, billingCost, isConfirmed)) > 1
"""

DANGLING_PURCHASE_IDS_SQL = ATTRIBUTION_CTES + """
SELECT purchaseId, count(*) AS references, count(DISTINCT userId) AS users
FROM parsed WHERE eventType = 'purchase' AND purchaseId IS NOT NULL
  AND purchaseId NOT IN (SELECT purchaseId FROM purchases WHERE purchaseId IS NOT NULL)
GROUP BY purchaseId
"""

UNREFERENCED_PURCHASES_SQL = ATTRIBUTION_CTES + """
SELECT * FROM purchases
WHERE purchaseId NOT IN (SELECT purchaseId FROM parsed
                         WHERE eventType = 'purchase' AND purchaseId IS NOT NULL)
"""

REPEATED_PURCHASE_REFERENCES_SQL = ATTRIBUTION_CTES + """
SELECT purchaseId, count(*) AS references, count(DISTINCT eventId) AS events, count(DISTINCT userId) AS users
FROM parsed WHERE eventType = 'purchase' AND purchaseId IS NOT NULL
GROUP BY purchaseId HAVING count(*) > 1
"""

ORPHAN_PURCHASE_EVENTS_SQL = ATTRIBUTION_CTES + """
SELECT userId, eventId, eventTime, purchaseId FROM tagged
WHERE eventType = 'purchase' AND sessionId IS NULL
"""

EVENT_TYPE_PROFILE_SQL = """
SELECT eventType, count(*) AS rows, count(DISTINCT userId) AS users,
  count(*) FILTER (WHERE attributes IS NULL) AS null_attributes,
  coalesce(eventType IN ('app_open', 'app_close', 'purchase'), false) AS kept
FROM app_events GROUP BY eventType
"""

TOP_USERS_BY_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, userId) AS INTEGER) AS rank, userId, events
FROM (SELECT userId, count(*) AS events FROM app_events GROUP BY userId)
ORDER BY events DESC, userId LIMIT 10
"""

PURCHASE_TIME_SKEW_SQL = ATTRIBUTION_CTES + """
SELECT e.eventId, e.purchaseId, e.eventTime, p.purchaseTime,
  CAST(epoch(p.purchaseTime) - epoch(e.eventTime) AS BIGINT) AS skew_seconds
FROM parsed e JOIN purchases p ON e.purchaseId = p.purchaseId
WHERE e.eventType = 'purchase' AND e.eventTime IS NOT NULL AND p.purchaseTime IS NOT NULL
"""

CAMPAIGNS_WITHOUT_REVENUE_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, count(*) AS opens FROM parsed
WHERE eventType = 'app_open' AND campaignId IS NOT NULL
  AND campaignId NOT IN (SELECT campaignId FROM campaign_revenue)
GROUP BY campaignId
"""

CAMPAIGN_ORDER_VALUE_SQL = ATTRIBUTION_CTES + """
SELECT campaignId, count(*) AS orders,
  CAST(sum(CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue,
  CAST(sum(CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) / count(*) AS average
FROM confirmed WHERE billingCost IS NOT NULL GROUP BY campaignId
"""

DAILY_CAMPAIGN_REVENUE_SQL = ATTRIBUTION_CTES + """
SELECT CAST(timezone('UTC', purchaseTime) AS DATE) AS day, campaignId,
  CAST(sum(CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue, count(*) AS orders
FROM confirmed WHERE purchaseTime IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_DAILY_REVENUE_SQL = ATTRIBUTION_CTES + """
SELECT day, campaignId, CAST(exact AS DOUBLE) AS revenue,
  CAST(sum(coalesce(exact, 0)) OVER (PARTITION BY campaignId ORDER BY day) AS DOUBLE) AS running
FROM (SELECT CAST(timezone('UTC', purchaseTime) AS DATE) AS day, campaignId,
        sum(CAST(billingCost AS DECIMAL(28, 6))) AS exact
      FROM confirmed WHERE purchaseTime IS NOT NULL GROUP BY ALL)
"""

HOURLY_CHANNEL_OPENS_SQL = ATTRIBUTION_CTES + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', eventTime))) AS hour, channelId, count(*) AS opens
FROM parsed WHERE eventType = 'app_open' AND eventTime IS NOT NULL AND channelId IS NOT NULL
GROUP BY ALL
"""

SESSION_DURATIONS_SQL = ATTRIBUTION_CTES + """
SELECT t.sessionId, max(t.userId) AS userId, coalesce(h.t.c, '') AS campaignId,
  coalesce(h.t.h, '') AS channelId,
  min(t.eventTime) FILTER (WHERE t.eventType = 'app_open' AND 's' || t.eventId = t.sessionId) AS started,
  max(t.eventTime) AS ended, count(*) AS events,
  CAST(epoch(max(t.eventTime)) - epoch(min(t.eventTime) FILTER (
    WHERE t.eventType = 'app_open' AND 's' || t.eventId = t.sessionId)) AS BIGINT) AS seconds
FROM tagged t JOIN heads h ON t.sessionId = h.sessionId
WHERE t.sessionId IS NOT NULL
GROUP BY t.sessionId, h.t
"""

USER_ACTIVITY_SQL = ATTRIBUTION_CTES + """
, owners AS (
  SELECT DISTINCT sessionId, userId FROM tagged WHERE sessionId IS NOT NULL
), revenue AS (
  SELECT o.userId, CAST(sum(CAST(c.billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue
  FROM confirmed c JOIN owners o ON c.sessionId = o.sessionId GROUP BY o.userId
), per_user AS (
  SELECT userId, count(DISTINCT sessionId) AS sessions,
    count(*) FILTER (WHERE eventType = 'purchase' AND purchaseId IS NOT NULL) AS purchase_events
  FROM tagged GROUP BY userId
)
SELECT a.userId, a.events, coalesce(p.sessions, 0) AS sessions,
  coalesce(p.purchase_events, 0) AS purchase_events, r.revenue
FROM (SELECT userId, count(*) AS events FROM app_events GROUP BY userId) a
LEFT JOIN per_user p ON a.userId = p.userId
LEFT JOIN revenue r ON a.userId = r.userId
"""

FIRST_TOUCH_REVENUE_SQL = ATTRIBUTION_CTES + """
, owners AS (
  SELECT DISTINCT sessionId, userId FROM tagged WHERE sessionId IS NOT NULL
), touches AS (
  SELECT userId, arg_min(campaignId, (eventTime IS NOT NULL, eventTime, eventId)) AS touch
  FROM tagged WHERE eventType = 'app_open' AND campaignId IS NOT NULL AND channelId IS NOT NULL
  GROUP BY userId
)
SELECT coalesce(t.touch, '') AS campaignId,
  CAST(sum(CAST(c.billingCost AS DECIMAL(28, 6))) AS DOUBLE) AS revenue,
  count(DISTINCT o.userId) AS users
FROM confirmed c JOIN owners o ON c.sessionId = o.sessionId
LEFT JOIN touches t ON o.userId = t.userId
GROUP BY ALL
"""

USER_PURCHASE_GAPS_SQL = ATTRIBUTION_CTES + """
SELECT userId, eventId, eventTime,
  lag(eventTime) OVER w AS previous,
  CAST(epoch(eventTime) - epoch(lag(eventTime) OVER w) AS BIGINT) AS gap_seconds
FROM tagged WHERE eventType = 'purchase' AND eventTime IS NOT NULL
WINDOW w AS (PARTITION BY userId ORDER BY eventTime, eventId)
"""

CHANNEL_SESSION_PIVOT_SQL = ATTRIBUTION_CTES + """
SELECT campaignId,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Search Ads'), 0) AS search_ads,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Social Feed'), 0) AS social_feed,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Video Promo'), 0) AS video_promo,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Mail Digest'), 0) AS mail_digest,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Partner Net'), 0) AS partner_net,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Push Notice'), 0) AS push_notice,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Affiliate Hub'), 0) AS affiliate_hub,
  coalesce(sum(sessions) FILTER (WHERE channelId = 'Display Net'), 0) AS display_net,
  coalesce(sum(sessions) FILTER (WHERE channelId NOT IN ('Search Ads', 'Social Feed', 'Video Promo',
    'Mail Digest', 'Partner Net', 'Push Notice', 'Affiliate Hub', 'Display Net')), 0) AS other,
  sum(sessions) AS total
FROM channel_sessions GROUP BY campaignId
"""

CAMPAIGN_SWITCHING_USERS_SQL = ATTRIBUTION_CTES + """
SELECT userId, count(DISTINCT campaignId) AS campaigns, count(*) AS opens
FROM parsed WHERE eventType = 'app_open' AND campaignId IS NOT NULL AND channelId IS NOT NULL
GROUP BY userId HAVING count(DISTINCT campaignId) >= 2
"""

CHANNEL_OVERLAP_SQL = ATTRIBUTION_CTES + """
, reach AS (
  SELECT DISTINCT userId, channelId FROM parsed
  WHERE eventType = 'app_open' AND campaignId IS NOT NULL AND channelId IS NOT NULL
)
SELECT a.channelId AS channel_a, b.channelId AS channel_b, count(*) AS users
FROM reach a JOIN reach b ON a.userId = b.userId AND a.channelId < b.channelId
GROUP BY ALL
"""

UNATTRIBUTED_REVENUE_SQL = ATTRIBUTION_CTES + """
SELECT
  CAST(coalesce(sum(CAST(billingCost AS DECIMAL(28, 6))) FILTER (WHERE sessionId IS NULL), 0) AS DOUBLE) AS orphan_revenue,
  CAST(coalesce(sum(CAST(billingCost AS DECIMAL(28, 6))) FILTER (WHERE sessionId IS NOT NULL AND campaignId = ''), 0) AS DOUBLE) AS incomplete_revenue,
  CAST(coalesce(sum(CAST(billingCost AS DECIMAL(28, 6))) FILTER (WHERE campaignId <> ''), 0) AS DOUBLE) AS attributed_revenue,
  CAST(coalesce(sum(CAST(billingCost AS DECIMAL(28, 6))), 0) AS DOUBLE) AS total_revenue
FROM confirmed
"""

CAMPAIGN_FUNNEL_SQL = ATTRIBUTION_CTES + """
, events_per_session AS (
  SELECT sessionId, count(purchaseId) > 0 AS has_event FROM session_rows GROUP BY sessionId
), per_session AS (
  SELECT a.sessionId, a.campaignId, bool_or(a.purchaseId IS NOT NULL) AS matched,
    bool_or(coalesce(a.isConfirmed, false)) AS converted
  FROM attribution a WHERE a.sessionId IS NOT NULL GROUP BY a.sessionId, a.campaignId
)
SELECT p.campaignId, count(*) AS sessions,
  count(*) FILTER (WHERE e.has_event) AS with_purchase_event,
  count(*) FILTER (WHERE p.matched) AS with_match,
  count(*) FILTER (WHERE p.converted) AS converted,
  count(*) FILTER (WHERE p.converted) / count(*) AS conversion
FROM per_session p JOIN events_per_session e ON p.sessionId = e.sessionId
GROUP BY p.campaignId
"""

PURCHASE_FEED_INGEST_SQL = r"""
SELECT purchaseId,
  CASE WHEN regexp_full_match(purchaseTime, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN timezone('UTC', try_strptime(purchaseTime, '%Y-%m-%d %H:%M:%S')) END AS purchaseTime,
  CASE WHEN regexp_full_match(trim(billingCost), '[+-]?\d+(\.\d+)?')
    THEN CAST(trim(billingCost) AS DOUBLE) END AS billingCost,
  CASE lower(isConfirmed) WHEN 'true' THEN true WHEN 'false' THEN false END AS isConfirmed
FROM purchase_feed
WHERE NOT (coalesce(purchaseId = 'purchaseId', false) AND coalesce(purchaseTime = 'purchaseTime', false)
  AND coalesce(billingCost = 'billingCost', false) AND coalesce(isConfirmed = 'isConfirmed', false))
"""

TYPED_FEED_SELECT = PURCHASE_FEED_INGEST_SQL

FEED_INCLUSIVE_TOP_CAMPAIGNS_SQL = attribution_ctes(
    ledger="ledger",
    inputs="typed_feed AS (" + TYPED_FEED_SELECT + "), ledger AS (SELECT * FROM purchases UNION ALL "
    "SELECT * FROM typed_feed), ",
).replace("FROM session_rows s LEFT JOIN ledger l", "FROM session_rows s LEFT JOIN "
          "(SELECT * FROM ledger WHERE purchaseId IS NOT NULL) l") + """
SELECT campaignId, revenue FROM campaign_revenue
ORDER BY exact DESC NULLS LAST, campaignId ASC LIMIT 10
"""

CLEAN_REPORT_JOB_SQL = attribution_ctes(
    events="clean_events",
    ledger="clean_purchases",
    inputs="clean_events AS (SELECT DISTINCT * FROM app_events), "
    "clean_purchases AS (SELECT DISTINCT * FROM purchases), ",
) + """
, top AS (
  SELECT campaignId, revenue FROM campaign_revenue
  ORDER BY exact DESC NULLS LAST, campaignId ASC LIMIT 10
), channels AS (
  SELECT campaignId, channelId AS topChannel FROM channel_sessions
  QUALIFY row_number() OVER (PARTITION BY campaignId ORDER BY sessions DESC, channelId) = 1
)
SELECT coalesce(t.campaignId, c.campaignId) AS campaignId, t.revenue, c.topChannel
FROM top t FULL OUTER JOIN channels c ON t.campaignId = c.campaignId
"""
