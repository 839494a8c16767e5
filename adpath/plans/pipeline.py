"""The attribution pipeline as one lazy chain of DataFrame operators.

clickstream -> keep app_open/app_close/purchase -> repair quotes -> parse
attributes -> sessions per user -> one row per session purchase -> left join
with the purchases ledger. Catalyst sees the whole chain: the event-type
filter and column pruning reach the scan, the JSON payload is parsed once,
and the wide steps are the session lookup (per user and week), the per-session
purchase count and the ledger join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.operators.attribution import attribute_purchases, confirmed_purchases, confirmed_revenue_pairs
from adpath.operators.events import APP_OPEN, extract_from_repaired, filter_event_types, normalize_quotes
from adpath.operators.reports import campaign_channel_summary, channel_sessions
from adpath.operators.sessions import session_openings, session_purchase_rows, tag_sessions
from adpath.plans.storage import materialize
from adpath.sources.tables import load_clickstream, load_purchases


def kept_events(clickstream: DataFrame) -> DataFrame:
    """Events of the kept types with parsed ids."""
    return clickstream.transform(filter_event_types).transform(normalize_quotes).transform(extract_from_repaired)


def tagged_events(clickstream: DataFrame) -> DataFrame:
    """Kept events with parsed ids, session id and the session's campaign and channel."""
    return tag_sessions(kept_events(clickstream))


def opened_sessions(clickstream: DataFrame) -> DataFrame:
    """Sessions with their campaign and channel, read from the opening events alone."""
    return session_openings(kept_events(clickstream))


def clickstream_sessions(clickstream: DataFrame, *, distinct_events: bool = False) -> DataFrame:
    """Clickstream to session rows: sessionId, campaignId, channelId, purchaseId.

    ``distinct_events`` counts every event id once, as if copies had been
    removed from the clickstream first.
    """
    return session_purchase_rows(tagged_events(clickstream), distinct_events=distinct_events)


def _purchase_sessions(events: DataFrame) -> DataFrame:
    return tag_sessions(events.where((F.col("eventType") == APP_OPEN) | F.col("purchaseId").isNotNull()))


def tagged_purchases(clickstream: DataFrame) -> DataFrame:
    """Like :func:`tagged_events`, with opens and events that name a purchase only.

    Nothing else changes which session a purchase belongs to, so all other
    events are dropped before sessions are looked up.
    """
    return _purchase_sessions(kept_events(clickstream))


def _purchase_rows_of(tagged: DataFrame, distinct_events: bool) -> DataFrame:
    return session_purchase_rows(tagged, distinct_events=distinct_events).where(F.col("purchaseId").isNotNull())


def purchase_rows(clickstream: DataFrame, *, distinct_events: bool = False) -> DataFrame:
    """The rows of :func:`clickstream_sessions` that name a purchase."""
    return _purchase_rows_of(tagged_purchases(clickstream), distinct_events)


def attribution(clickstream: DataFrame, purchases: DataFrame) -> DataFrame:
    """Session rows matched with the ledger (every session row kept)."""
    return attribute_purchases(clickstream_sessions(clickstream), purchases)


def load_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution(load_clickstream(spark, data_dir), load_purchases(spark, data_dir))


def load_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return confirmed_purchases(load_attribution(spark, data_dir))


def revenue_pairs(
    clickstream: DataFrame, purchases: DataFrame, *, by=("campaignId", "channelId"), ledger_by=None
) -> DataFrame:
    """Confirmed revenue per (campaign, channel), or per other keys: the input of every revenue report."""
    return confirmed_revenue_pairs(purchase_rows(clickstream), purchases, by=by, ledger_by=ledger_by)


def load_revenue_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return revenue_pairs(load_clickstream(spark, data_dir), load_purchases(spark, data_dir), **options)


def report_summary(
    clickstream: DataFrame, purchases: DataFrame, *, distinct_events: bool = False
) -> DataFrame:
    """Sessions and confirmed revenue per (campaign, channel): what both project reports read.

    Sessions are counted from the opening events, so only the revenue half
    needs the session rows. The parsed events are stored first: both halves read
    them several times, and reading and parsing the clickstream costs most.
    """
    events = materialize(kept_events(clickstream))
    rows = _purchase_rows_of(_purchase_sessions(events), distinct_events)
    return campaign_channel_summary(channel_sessions(session_openings(events)), confirmed_revenue_pairs(rows, purchases))
