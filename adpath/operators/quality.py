"""Data-quality checks on the clickstream and the purchases ledger.

Each check names the rows or keys that make the attribution count something
twice, miss something or guess: re-sent events, ledger corrections, purchase
ids that match nothing, purchases nobody references. All are aggregations
that combine partially before their shuffle, so a hot key costs one row per
task, not one row per event.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpath.operators.events import APP_OPEN, KEPT_EVENT_TYPES, PURCHASE
from adpath.sources.schemas import CLICKSTREAM_SCHEMA, PURCHASES_SCHEMA

_LEDGER_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]
_EVENT_COLUMNS = [f.name for f in CLICKSTREAM_SCHEMA.fields]


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Event ids that occur in more than one row, with their number of copies."""
    return (
        events.groupBy("eventId")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event id (copies of an event are identical)."""
    return events.select(*_EVENT_COLUMNS).distinct()


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """One row per distinct ledger row; NULLs count as equal."""
    return purchases.select(*_LEDGER_COLUMNS).distinct()


def purchase_corrections(purchases: DataFrame) -> DataFrame:
    """Purchase ids whose ledger rows differ, with row, version and cost counts."""
    versions = purchases.groupBy(*_LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("purchaseId")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(F.col("isConfirmed"), F.col("_copies")).otherwise(0)).alias("confirmed"),
            F.min("billingCost").alias("min_cost"),
            F.max("billingCost").alias("max_cost"),
        )
        .where(F.col("versions") > 1)
        .select("purchaseId", "rows", "versions", "confirmed", "min_cost", "max_cost")
    )


def _purchase_references(extracted: DataFrame) -> DataFrame:
    return extracted.where(
        (F.col("eventType") == PURCHASE) & F.col("purchaseId").isNotNull()
    )


def dangling_purchase_ids(extracted: DataFrame, purchases: DataFrame) -> DataFrame:
    """Referenced purchase ids missing from the ledger, with reference and user counts.

    References are aggregated per id first, so the anti join moves one row
    per id rather than one per event.
    """
    per_id = _purchase_references(extracted).groupBy("purchaseId").agg(
        F.count(F.lit(1)).alias("references"), F.count_distinct("userId").alias("users")
    )
    ledger_ids = purchases.select("purchaseId").where(F.col("purchaseId").isNotNull()).distinct()
    return per_id.join(ledger_ids, "purchaseId", "left_anti")


def unreferenced_purchases(purchases: DataFrame, extracted: DataFrame) -> DataFrame:
    """Ledger rows whose id no purchase event names."""
    referenced = _purchase_references(extracted).select("purchaseId").distinct()
    return purchases.select(*_LEDGER_COLUMNS).join(referenced, "purchaseId", "left_anti")


def repeated_purchase_references(extracted: DataFrame) -> DataFrame:
    """Purchase ids named by more than one purchase event row."""
    return (
        _purchase_references(extracted)
        .groupBy("purchaseId")
        .agg(
            F.count(F.lit(1)).alias("references"),
            F.count_distinct("eventId").alias("events"),
            F.count_distinct("userId").alias("users"),
        )
        .where(F.col("references") > 1)
    )


def half_attributed_opens(parsed: DataFrame) -> DataFrame:
    """Opens with an attribute map that lacks the campaign or the channel.

    ``parsed`` holds the extracted ids plus ``attributeMap``; opens without a
    map are not listed.
    """
    return parsed.where(
        (F.col("eventType") == APP_OPEN)
        & F.col("attributeMap").isNotNull()
        & (F.col("campaignId").isNull() | F.col("channelId").isNull())
    ).select("userId", "eventId", "eventTime", "campaignId", "channelId")


def orphan_purchase_events(sessions: DataFrame) -> DataFrame:
    """Purchase events before any open of their user (no session)."""
    return sessions.where(
        (F.col("eventType") == PURCHASE) & F.col("sessionId").isNull()
    ).select("userId", "eventId", "eventTime", "purchaseId")


def event_type_profile(events: DataFrame) -> DataFrame:
    """Per raw event type: rows, users, rows without payload, and whether it is kept."""
    return events.groupBy("eventType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("userId").alias("users"),
        F.count(F.when(F.col("attributes").isNull(), F.lit(1))).alias("null_attributes"),
    ).select(
        "eventType",
        "rows",
        "users",
        "null_attributes",
        F.coalesce(F.col("eventType").isin(list(KEPT_EVENT_TYPES)), F.lit(False)).alias("kept"),
    )


def attribute_key_profile(keyed_events: DataFrame) -> DataFrame:
    """Per event type and payload key: events holding the key, and JSON nulls among them.

    ``keyed_events`` has one ``(eventType, key, value)`` row per map entry.
    """
    return keyed_events.groupBy("eventType", "key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
    )


def top_users_by_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most rows, ranked 1..n; ties go to the smaller id."""
    order = [F.col("events").desc(), F.col("userId").asc_nulls_first()]
    top = (
        events.groupBy("userId")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "userId", "events"
    )


def purchase_time_skew(extracted: DataFrame, purchases: DataFrame) -> DataFrame:
    """Seconds between each purchase event and the ledger's billing time of its id."""
    event_side = _purchase_references(extracted).where(F.col("eventTime").isNotNull()).select(
        "eventId", "purchaseId", "eventTime"
    )
    ledger_side = purchases.where(
        F.col("purchaseTime").isNotNull() & F.col("purchaseId").isNotNull()
    ).select("purchaseId", "purchaseTime")
    return event_side.join(ledger_side, "purchaseId").select(
        "eventId",
        "purchaseId",
        "eventTime",
        "purchaseTime",
        (F.unix_seconds(F.col("purchaseTime")) - F.unix_seconds(F.col("eventTime"))).alias("skew_seconds"),
    )


def campaigns_without_revenue(extracted: DataFrame, revenue: DataFrame) -> DataFrame:
    """Campaigns seen on opens that have no confirmed revenue row, with their open count."""
    opens = (
        extracted.where((F.col("eventType") == APP_OPEN) & F.col("campaignId").isNotNull())
        .groupBy("campaignId")
        .agg(F.count(F.lit(1)).alias("opens"))
    )
    return opens.join(revenue.select("campaignId"), "campaignId", "left_anti")
