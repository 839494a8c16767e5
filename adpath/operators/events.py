"""Clickstream event operators: keep, repair and parse.

The attribution uses three event types. Their payloads are repaired (curly
quotes), unwrapped (one brace layer) and parsed into a string map from which
the campaign, channel and purchase ids are lifted. All of it is row-local:
no shuffle, and the event-type filter sits directly over the scan so Parquet
skips row groups that hold none of the kept types.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.functions.payload import (
    attribute_map,
    map_entries,
    parse_attributes,
    repair_quotes,
    unwrap_braces,
)

APP_OPEN = "app_open"
APP_CLOSE = "app_close"
PURCHASE = "purchase"

# The event types the attribution reads, matched exactly (case and spaces count).
KEPT_EVENT_TYPES = (APP_OPEN, APP_CLOSE, PURCHASE)

# Payload keys lifted into columns, with the column each one becomes.
ATTRIBUTE_COLUMNS = (
    ("campaign_id", "campaignId"),
    ("channel_id", "channelId"),
    ("purchase_id", "purchaseId"),
)

EVENT_COLUMNS = ("userId", "eventId", "eventTime", "eventType")


def filter_event_types(events: DataFrame, event_types: Iterable[str] = KEPT_EVENT_TYPES) -> DataFrame:
    """Keep rows whose ``eventType`` equals one of ``event_types`` exactly.

    NULL types are dropped; repeated rows are kept as often as they occur.
    """
    return events.where(F.col("eventType").isin(list(event_types)))


def normalize_quotes(events: DataFrame, source: str = "attributes", target: str = "attrs") -> DataFrame:
    """Replace ``source`` with ``target``: the payload with curly quotes repaired."""
    others = [c for c in events.columns if c != source]
    return events.select(*others, repair_quotes(F.col(source)).alias(target))


def unwrap_payload(events: DataFrame, source: str = "attributes") -> DataFrame:
    """Per event: ``eventId`` and ``payload``, the repaired text with one brace layer removed."""
    return events.select("eventId", unwrap_braces(repair_quotes(F.col(source))).alias("payload"))


def with_attribute_map(events: DataFrame, source: str = "attributes", target: str = "attributeMap") -> DataFrame:
    """Add the parsed attribute map of each event (NULL when it has none)."""
    return events.withColumn(target, attribute_map(F.col(source)))


def parse_attribute_map(events: DataFrame, source: str = "attributes") -> DataFrame:
    """One ``(eventId, key, value)`` row per distinct key of each event's attribute map.

    Events without a map or with an empty one give no rows.
    """
    parsed = events.select("eventId", attribute_map(F.col(source)).alias("_attributes"))
    return parsed.select("eventId", F.inline(map_entries(F.col("_attributes"))))


def extract_attributes(events: DataFrame, source: str = "attributes") -> DataFrame:
    """Event columns plus ``campaignId``, ``channelId`` and ``purchaseId``.

    The values come from the event's attribute map, whatever its type; a
    missing map or key gives NULL. The payload column is dropped.
    """
    parsed = events.select(*EVENT_COLUMNS, attribute_map(F.col(source)).alias("_attributes"))
    return parsed.select(
        *EVENT_COLUMNS,
        *[F.col("_attributes").getItem(key).alias(name) for key, name in ATTRIBUTE_COLUMNS],
    )


def extract_from_repaired(events: DataFrame, source: str = "attrs") -> DataFrame:
    """``extract_attributes`` for events whose quotes are already repaired."""
    parsed = events.select(
        *EVENT_COLUMNS, parse_attributes(unwrap_braces(F.col(source))).alias("_attributes")
    )
    return parsed.select(
        *EVENT_COLUMNS,
        *[F.col("_attributes").getItem(key).alias(name) for key, name in ATTRIBUTE_COLUMNS],
    )


def attribute_parse_failures(events: DataFrame, source: str = "attributes") -> DataFrame:
    """Kept events whose non-empty payload yields no attribute map.

    ``reason`` is ``no_braces`` when unwrapping leaves nothing, else
    ``not_object``. An empty map such as ``{{}}`` is not a failure.
    """
    payload = unwrap_braces(repair_quotes(F.col(source)))
    return (
        filter_event_types(events)
        .where(F.col(source).isNotNull() & (F.col(source) != ""))
        .withColumn("_payload", payload)
        .where(parse_attributes(F.col("_payload")).isNull())
        .select(
            *EVENT_COLUMNS,
            source,
            F.when(F.col("_payload") == "", F.lit("no_braces"))
            .otherwise(F.lit("not_object"))
            .alias("reason"),
        )
    )
