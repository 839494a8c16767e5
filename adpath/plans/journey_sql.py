"""DuckDB statements of the journey, retention, cart, load and ledger reports, to compare Spark's results with."""

from adpath.plans.reference_sql import ATTRIBUTION_CTES, PURCHASE_FEED_INGEST_SQL

PURCHASE_LEDGER_MERGE_SQL = "WITH feed AS (" + PURCHASE_FEED_INGEST_SQL + """)
SELECT purchaseId, purchaseTime, billingCost, isConfirmed
FROM (SELECT * FROM purchases UNION ALL SELECT * FROM feed)
WHERE purchaseId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY purchaseId
  ORDER BY purchaseTime DESC NULLS LAST, isConfirmed DESC NULLS LAST, billingCost DESC NULLS LAST) = 1
"""

CONVERSION_PATHS_SQL = ATTRIBUTION_CTES + """
, opens AS (
  SELECT DISTINCT userId, eventTime, eventId, sessionId FROM tagged WHERE eventType = 'app_open'
), outcomes AS (
  SELECT sessionId, sum(CAST(billingCost AS DECIMAL(28, 6))) AS exact FROM confirmed GROUP BY sessionId
), sessions AS (
  SELECT o.*, coalesce(h.t.h, '') AS channelId, c.sessionId IS NOT NULL AS converts, coalesce(c.exact, 0) AS exact
  FROM opens o JOIN heads h ON h.sessionId = o.sessionId LEFT JOIN outcomes c ON c.sessionId = o.sessionId
), numbered AS (
  SELECT *, coalesce(sum(converts::INT) OVER (PARTITION BY userId ORDER BY eventTime NULLS FIRST, eventId
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey
  FROM sessions
), journeys AS (
  SELECT string_agg(channelId, ' > ' ORDER BY eventTime NULLS FIRST, eventId) AS path,
    bool_or(converts) AS converts, sum(exact) AS exact
  FROM numbered GROUP BY userId, journey
)
SELECT path, count(*) AS journeys, count(*) FILTER (WHERE converts) AS conversions, CAST(sum(exact) AS DOUBLE) AS revenue
FROM journeys GROUP BY path
"""

CAMPAIGN_RETENTION_SQL = ATTRIBUTION_CTES + """
, opens AS (
  SELECT * FROM parsed WHERE eventType = 'app_open' AND eventTime IS NOT NULL
), firsts AS (
  SELECT userId, campaignId, eventTime AS start FROM opens
  WHERE campaignId IS NOT NULL AND channelId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY eventTime, eventId) = 1
), weekly AS (
  SELECT f.campaignId, CAST((epoch_us(o.eventTime) - epoch_us(f.start)) // 604800000000 AS INTEGER) AS week,
    count(DISTINCT o.userId) AS users
  FROM opens o JOIN firsts f ON f.userId = o.userId AND o.eventTime >= f.start GROUP BY ALL
)
SELECT *, users / max(users) FILTER (WHERE week = 0) OVER (PARTITION BY campaignId) AS retention FROM weekly
"""

ABANDONED_CARTS_SQL = r"""
WITH carts AS (
  SELECT userId, eventTime, CASE WHEN coalesce(try(json_type(payload)) = 'OBJECT', false)
    THEN json_extract_string(payload, '$.item_id') END AS itemId
  FROM (SELECT *, regexp_extract(translate(attributes, '“”', '""'), '(?s)\{(.*)\}', 1) AS payload
        FROM app_events WHERE eventType = 'add_to_cart' AND eventTime IS NOT NULL)
)
SELECT userId, itemId, max(eventTime) AS added_at FROM carts c
WHERE itemId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM app_events p WHERE p.userId = c.userId AND p.eventType = 'purchase' AND p.eventTime >= c.eventTime)
GROUP BY userId, itemId
"""

HOT_USER_SESSION_BALANCE_SQL = ATTRIBUTION_CTES + """
SELECT userId, CAST(timezone('UTC', eventTime) AS DATE) AS day, count(*) AS events, count(DISTINCT sessionId) AS sessions,
  CAST(sum(count(*)) OVER (PARTITION BY userId) AS BIGINT) AS user_events
FROM tagged GROUP BY userId, day
"""

TIME_DECAY_ATTRIBUTION_SQL = ATTRIBUTION_CTES + """
, sales AS (
  SELECT row_number() OVER () AS id, p.userId, p.eventTime AS sold, l.billingCost AS cost
  FROM parsed p JOIN purchases l ON l.purchaseId = p.purchaseId
  WHERE p.eventType = 'purchase' AND p.eventTime IS NOT NULL AND l.isConfirmed AND l.billingCost IS NOT NULL
), touches AS (
  SELECT DISTINCT userId, eventId, eventTime AS opened, campaignId, channelId FROM parsed
  WHERE eventType = 'app_open' AND campaignId IS NOT NULL AND channelId IS NOT NULL
), pairs AS (
  SELECT s.id, s.cost, coalesce(t.campaignId, '') AS campaignId, coalesce(t.channelId, '') AS channelId,
    coalesce(pow(2::DOUBLE, (epoch_us(t.opened) - epoch_us(s.sold))::DOUBLE / 604800000000), 1) AS weight
  FROM sales s LEFT JOIN touches t ON t.userId = s.userId AND t.opened <= s.sold AND t.opened >= s.sold - INTERVAL 720 HOURS
), shares AS (
  SELECT *, weight / sum(weight) OVER (PARTITION BY id) AS share FROM pairs
)
SELECT campaignId, channelId, sum(share) AS sales, sum(share * cost) AS revenue FROM shares GROUP BY ALL
"""

USER_PROFILES_SQL = ATTRIBUTION_CTES + """
, lasts AS (
  SELECT userId, 's' || eventId AS sessionId FROM parsed WHERE eventType = 'app_open'
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY eventTime DESC NULLS LAST, eventId DESC) = 1
), counts AS (
  SELECT userId, count(DISTINCT eventId) FILTER (WHERE eventType = 'app_open') AS opens,
    count(DISTINCT purchaseId) FILTER (WHERE eventType = 'purchase') AS purchases
  FROM parsed GROUP BY userId
), seen AS (
  SELECT userId, max(eventTime) AS last_seen FROM app_events GROUP BY userId
)
SELECT s.userId, s.last_seen, l.sessionId, CASE WHEN l.sessionId IS NOT NULL THEN coalesce(h.t.c, '') END AS campaignId,
  CASE WHEN l.sessionId IS NOT NULL THEN coalesce(h.t.h, '') END AS channelId,
  coalesce(c.opens, 0) AS opens, coalesce(c.purchases, 0) AS purchases
FROM seen s LEFT JOIN lasts l USING (userId) LEFT JOIN counts c USING (userId) LEFT JOIN heads h ON h.sessionId = l.sessionId
"""
