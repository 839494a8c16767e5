"""Sessions: assign, summarize and flatten.

A session starts at an ``app_open`` and holds every later event of the same
user up to that user's next open; ``app_close`` ends nothing and there is no
time-out. Its id is ``'s'`` plus the opening event's id, and its campaign and
channel are those of the opening event when both are present, else ``''``.
Events before a user's first open have no session (NULL id); the events of
all users before their first open count as one unattributed group.

Order within a user: ``eventTime`` ascending with NULL first, opens before
other types at equal times, then ``eventId``. Identical repeated rows are
peers in that order and always land in the same session.

Scale. One user may hold a large share of all rows, so no task sorts a user's
whole history. Events are sorted per user and week; what a week inherits from the
weeks before it, the user's latest open, comes from a table of one row per user
and week that combines before its shuffle. A hot user thus spreads over as many
tasks as the history has weeks, each event moves once, and the plan is the same for
every size of input. With shorter spans most users would have a row in that table for
nearly every event, and it would outweigh the events themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.time import time_key, week_key
from adpath.operators.events import APP_OPEN, PURCHASE

SESSION_PREFIX = "s"


def _is_type(event_type: str) -> Column:
    return F.coalesce(F.col("eventType") == event_type, F.lit(False))


def _open_head(open_type: str) -> Column:
    """The session an open starts, as an orderable struct; NULL on other rows.

    Ordered by time, then event id, so the running maximum over a user's
    events is their latest open. Campaign and channel are kept only when both
    are present, so among copies of one open a complete pair wins.
    """
    complete = F.col("campaignId").isNotNull() & F.col("channelId").isNotNull()
    return F.when(
        _is_type(open_type),
        F.struct(
            time_key().alias("t"),
            F.col("eventId").alias("e"),
            F.when(complete, F.col("campaignId")).alias("c"),
            F.when(complete, F.col("channelId")).alias("h"),
        ),
    )


def tag_sessions(events: DataFrame, *, open_type: str = APP_OPEN, prefix: str = SESSION_PREFIX) -> DataFrame:
    """Events plus ``sessionId``, ``sessionCampaignId`` and ``sessionChannelId``.

    Needs ``userId``, ``eventId``, ``eventTime``, ``eventType``, ``campaignId``
    and ``channelId``; other columns pass through. An open belongs to its own
    session, any other event to the latest open at or before its time.
    """
    timed = events.withColumn("_week", week_key())
    before = Window.partitionBy("userId").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = timed.groupBy("userId", "_week").agg(F.max(_open_head(open_type)).alias("_open"))
    inherited = weeks.select("userId", "_week", F.max("_open").over(before).alias("_inherited")).where("_inherited IS NOT NULL")
    # Rows of one time see each other, so an open counts for everything at its own time.
    so_far = Window.partitionBy("userId", "_week").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = (
        timed.join(inherited, ["userId", "_week"], "left")
        # Added after the join's shuffle, which would carry the ids twice.
        .withColumns({"_open": _open_head(open_type), "_time": time_key()})
        .withColumn("_latest", F.max("_open").over(so_far))
        .withColumn("_session", F.coalesce("_open", "_latest", "_inherited"))
    )
    return tagged.select(
        *events.columns,
        F.concat(F.lit(prefix), F.col("_session.e")).alias("sessionId"),
        F.coalesce(F.col("_session.c"), F.lit("")).alias("sessionCampaignId"),
        F.coalesce(F.col("_session.h"), F.lit("")).alias("sessionChannelId"),
    )


def assign_sessions(events: DataFrame, **options) -> DataFrame:
    """Add ``sessionId``: the session opened by the user's latest open at or before the row."""
    return tag_sessions(events, **options).drop("sessionCampaignId", "sessionChannelId")


def session_openings(events: DataFrame, *, open_type: str = APP_OPEN, prefix: str = SESSION_PREFIX) -> DataFrame:
    """One row per opening event with its session, campaign and channel; no session window.

    Every open starts a session of its own, so counts of sessions need only the
    opens. Events before a user's first open form the group without a session:
    a user whose first event is no open adds a row with a NULL ``sessionId``.
    Finding them takes one minimum per user, combined before its shuffle.
    """
    complete = F.col("campaignId").isNotNull() & F.col("channelId").isNotNull()
    opens = events.where(_is_type(open_type)).select(
        F.concat(F.lit(prefix), F.col("eventId")).alias("sessionId"),
        F.when(complete, F.col("campaignId")).otherwise("").alias("campaignId"),
        F.when(complete, F.col("channelId")).otherwise("").alias("channelId"),
    )
    first = F.min(F.struct(time_key().alias("time"), (~_is_type(open_type)).alias("before_open")))
    orphans = events.groupBy("userId").agg(first.alias("_first")).where("_first.before_open")
    return opens.unionByName(
        orphans.select(
            F.lit(None).cast("string").alias("sessionId"), F.lit("").alias("campaignId"), F.lit("").alias("channelId")
        )
    )


def _purchase_id_of(purchase_type: str) -> Column:
    return F.when(_is_type(purchase_type), F.col("purchaseId"))


def summarize_sessions(tagged: DataFrame, *, purchase_type: str = PURCHASE) -> DataFrame:
    """One row per session: campaign, channel and its sorted purchase ids.

    ``tagged`` is the output of :func:`tag_sessions`. Repeated ids are kept.
    The NULL session (events before any open) is one row as well; its id list
    holds every such purchase id, so use :func:`session_purchase_rows` where
    that list may be large.
    """
    return tagged.groupBy("sessionId").agg(
        F.max("sessionCampaignId").alias("campaignId"),
        F.max("sessionChannelId").alias("channelId"),
        F.array_sort(F.collect_list(_purchase_id_of(purchase_type))).alias("purchaseIds"),
    )


def session_purchase_rows(
    tagged: DataFrame,
    *,
    purchase_type: str = PURCHASE,
    carry: Sequence[str] = (),
    distinct_events: bool = False,
) -> DataFrame:
    """One row per purchase id of each session; one NULL-id row for a session without.

    Equal to flattening :func:`summarize_sessions`, but without per-session
    arrays: purchase events become rows where they are, and one count per
    session finds those without an id. Readers that need purchases only, such
    as revenue, filter on ``purchaseId``; Spark then drops the second part and
    looks up sessions for purchase events alone.
    ``carry`` names extra columns that are constant within a session (such as
    a user bucket) to keep on every row; they also split the NULL session
    into one group per value.

    ``distinct_events`` gives the rows of the clickstream with one row per
    event id: copies of an event are identical and share a session, so only
    purchase events need their copies removed.
    """
    purchase_id = _purchase_id_of(purchase_type)
    session_keys = ["sessionId", "sessionCampaignId", "sessionChannelId", *carry]
    renamed = [
        "sessionId",
        F.col("sessionCampaignId").alias("campaignId"),
        F.col("sessionChannelId").alias("channelId"),
    ]
    with_purchase = tagged.where(purchase_id.isNotNull()).select(*renamed, "purchaseId", *carry, "eventId")
    if distinct_events:
        with_purchase = with_purchase.distinct()
    without_purchase = (
        tagged.groupBy(*session_keys)
        .agg(F.count(purchase_id).alias("_ids"))
        .where(F.col("_ids") == 0)
        .select(*renamed, F.lit(None).cast("string").alias("purchaseId"), *carry)
    )
    return with_purchase.drop("eventId").unionByName(without_purchase)
