"""DuckDB statements of the conversion, customer, alert and first-purchase reports, to compare Spark's results with."""

from adpath.plans.journey_sql import PURCHASE_LEDGER_MERGE_SQL
from adpath.plans.reference_sql import ATTRIBUTION_CTES

CHANNEL_CONVERSION_EXPORT_SQL = ATTRIBUTION_CTES + ", ledger AS (" + PURCHASE_LEDGER_MERGE_SQL + """)
, firsts AS (
  SELECT * FROM tagged WHERE eventType = 'purchase' AND purchaseId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY purchaseId ORDER BY eventTime NULLS LAST, eventId) = 1
)
SELECT f.purchaseId, h.t.h AS channelId, h.t.c AS campaignId, f.eventTime, l.billingCost
FROM firsts f JOIN heads h ON h.sessionId = f.sessionId JOIN ledger l ON l.purchaseId = f.purchaseId
WHERE l.isConfirmed AND h.t.h <> ''
"""

CUSTOMER_RFM_SCORES_SQL = ATTRIBUTION_CTES + ", ledger AS (" + PURCHASE_LEDGER_MERGE_SQL + """)
, users AS (
  SELECT p.userId, max(l.purchaseTime) AS last_purchase, count(*) AS purchases,
    coalesce(sum(CAST(l.billingCost AS DECIMAL(28, 6))), 0) AS exact
  FROM (SELECT DISTINCT userId, purchaseId FROM parsed WHERE eventType = 'purchase') p
  JOIN ledger l ON l.purchaseId = p.purchaseId AND l.isConfirmed
  GROUP BY p.userId
)
SELECT userId, last_purchase, purchases, CAST(exact AS DOUBLE) AS revenue,
  1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY exact) - 1) // count(*) OVER () AS revenue_score
FROM users
"""

CAMPAIGN_TRAFFIC_ALERTS_SQL = ATTRIBUTION_CTES + """
, opens AS (
  SELECT campaignId, CAST(timezone('UTC', eventTime) AS DATE) AS day, count(DISTINCT eventId) AS opens
  FROM parsed WHERE eventType = 'app_open' AND eventTime IS NOT NULL AND campaignId IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT c.campaignId, d.day, coalesce(o.opens, 0) AS opens
  FROM (SELECT DISTINCT campaignId FROM opens) c
  CROSS JOIN (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-10-01', DATE '2025-12-01', INTERVAL 1 DAY)) d
  LEFT JOIN opens o ON o.campaignId = c.campaignId AND o.day = d.day
), usual AS (
  SELECT a.campaignId, a.day, a.opens, median(b.opens) AS usual, list(b.opens) AS earlier
  FROM filled a JOIN filled b ON b.campaignId = a.campaignId AND b.day BETWEEN a.day - 14 AND a.day - 1
  WHERE a.day >= DATE '2025-10-15' GROUP BY ALL
), spreads AS (
  SELECT campaignId, day, opens, usual, list_median(list_transform(earlier, lambda n: abs(n - usual))) AS spread FROM usual
)
SELECT *, abs(opens - usual) > 5 * greatest(spread, 1) AS alert FROM spreads
"""

TIME_TO_FIRST_PURCHASE_SQL = ATTRIBUTION_CTES + """
, seen AS (
  SELECT * FROM parsed WHERE epoch_us(eventTime) < epoch_us(TIMESTAMP '2025-12-01 00:00:00')
), firsts AS (
  SELECT userId, campaignId, eventTime AS start FROM seen
  WHERE eventType = 'app_open' AND campaignId IS NOT NULL AND channelId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY eventTime, eventId) = 1
), waits AS (
  SELECT f.userId, f.campaignId, min(epoch_us(p.eventTime)) AS bought,
    (coalesce(min(epoch_us(p.eventTime)), epoch_us(TIMESTAMP '2025-12-01 00:00:00')) - epoch_us(f.start)) // 86400000000 AS day
  FROM firsts f LEFT JOIN seen p ON p.userId = f.userId AND p.eventType = 'purchase' AND p.eventTime >= f.start
  GROUP BY f.userId, f.campaignId, f.start
), days AS (
  SELECT campaignId, day, count(bought) AS buyers,
    CAST(sum(count(*)) OVER (PARTITION BY campaignId ORDER BY day DESC) AS BIGINT) AS at_risk
  FROM waits GROUP BY campaignId, day
)
SELECT a.campaignId, a.day, a.at_risk, a.buyers, product(1 - b.buyers / b.at_risk) AS waiting
FROM days a JOIN days b ON b.campaignId = a.campaignId AND b.day <= a.day
WHERE a.buyers > 0 GROUP BY ALL
"""
