"""Building small test DataFrames with the project's schemas."""

import datetime

from adpath.sources.schemas import CLICKSTREAM_SCHEMA, PURCHASES_SCHEMA


def ts(text):
    return None if text is None else datetime.datetime.fromisoformat(text)


def clickstream(spark, rows):
    """Rows of (userId, eventId, eventTime text, eventType, attributes)."""
    return spark.createDataFrame([(u, e, ts(t), k, a) for u, e, t, k, a in rows], CLICKSTREAM_SCHEMA)


def purchases(spark, rows):
    """Rows of (purchaseId, purchaseTime text, billingCost, isConfirmed)."""
    return spark.createDataFrame([(p, ts(t), c, f) for p, t, c, f in rows], PURCHASES_SCHEMA)


def open_payload(campaign=None, channel=None):
    parts = []
    if campaign is not None:
        parts.append(f'"campaign_id": "{campaign}"')
    if channel is not None:
        parts.append(f'"channel_id": "{channel}"')
    return "{{" + ", ".join(parts) + "}}"


def purchase_payload(purchase_id):
    return '{{"purchase_id": "' + purchase_id + '"}}'
