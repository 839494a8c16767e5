"""Keeping sessions, attribution and report partials current under a stream.

Sessions depend on a user's whole history: a late ``app_open`` moves later
events of its user into a new session, so no watermark can close a session
for good and no event may be dropped as late. The job therefore keeps the
events themselves and recomputes what a micro-batch can change:

* every batch's events of the kept types are appended to an event store
  partitioned by ``(_batch, _bucket)``, where ``_bucket`` is a hash bucket of the user;
* the buckets the batch touches are re-read (partition pruning) and pushed
  through the batch pipeline: sessions, session rows and ledger join;
* the campaign-by-channel summary is taken from the stored attribution rows;
* results are written per bucket with dynamic partition overwrite.

Each write replaces exactly the partitions its batch owns, so replaying a
batch after a failure or restart rewrites the same files: the checkpointed
offsets plus idempotent writes give exactly-once results. The state folder
holds:

``events/``       the raw events of the kept types, by batch and bucket;
``sessions/``     kept events with their session ids, by bucket;
``attribution/``  attribution rows, by bucket (events before any open are
                  kept per bucket; the one global row for an empty
                  unattributed group is added by :func:`read_attribution`);
``summary/``      exact revenue, confirmed rows and distinct sessions per
                  campaign and channel, by bucket;
``orphans/``      per bucket, events without a session and their purchase ids.

Sessions never cross users and users never cross buckets, so per-bucket
results add up exactly. The cost of a batch is the history of the buckets it
touches; more buckets make that smaller.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpath.functions.money import exact_sum
from adpath.operators.attribution import match_ledger
from adpath.operators.events import PURCHASE, filter_event_types
from adpath.operators.sessions import session_purchase_rows
from adpath.plans import pipeline
from adpath.sources.schemas import ATTRIBUTION_COLUMNS

DEFAULT_BUCKETS = 64

SESSION_COLUMNS = (
    "userId",
    "eventId",
    "eventTime",
    "eventType",
    "campaignId",
    "channelId",
    "purchaseId",
    "sessionId",
)


def user_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("userId")), F.lit(buckets)).cast("int")


def _write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")  # most of the state is ids, which only an entropy coder shrinks
        .partitionBy(*partition_cols)
        .parquet(path)
    )


class AttributionState:
    """The folders of one streaming attribution job."""

    def __init__(self, state_dir: str):
        self.root = state_dir
        self.events = os.path.join(state_dir, "events")
        self.sessions = os.path.join(state_dir, "sessions")
        self.attribution = os.path.join(state_dir, "attribution")
        self.summary = os.path.join(state_dir, "summary")
        self.orphans = os.path.join(state_dir, "orphans")


def summarize_attribution(rows: DataFrame) -> DataFrame:
    """Exact revenue, confirmed rows and distinct sessions per bucket, campaign and channel.

    ``_names_purchase`` tells the rows of sessions with purchases from those without. The latter
    have one row per session and are counted as they are; only the former's ids are shuffled to tell them apart.
    """
    confirmed = F.coalesce(F.col("isConfirmed"), F.lit(False))
    with_purchase = F.count_distinct(F.when(F.col("_names_purchase"), F.col("sessionId")))
    without_purchase = F.count(F.when(~F.col("_names_purchase"), F.col("sessionId")))
    return rows.groupBy("_bucket", "campaignId", "channelId").agg(
        exact_sum(F.when(confirmed, F.col("billingCost"))).alias("_exact"),
        F.count(F.when(confirmed, F.lit(1))).alias("_confirmed"),
        (with_purchase + without_purchase).alias("sessions"),
    )


def process_batch(
    batch: DataFrame,
    batch_id: int,
    purchases: DataFrame,
    state: AttributionState,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Store one micro-batch and recompute the user buckets it touches."""
    spark = batch.sparkSession
    landed = filter_event_types(batch).withColumn("_bucket", user_bucket(buckets)).withColumn("_batch", F.lit(batch_id))
    _write_partitions(landed, state.events, "_batch", "_bucket")
    # At most ``buckets`` values: the only thing collected to the driver.
    touched = [row._bucket for row in landed.select("_bucket").distinct().collect()]
    if not touched:
        return
    history = spark.read.parquet(state.events).where(F.col("_bucket").isin(touched)).drop("_batch", "_bucket")
    assigned = pipeline.tagged_events(history).withColumn("_bucket", user_bucket(buckets))
    _write_partitions(assigned, state.sessions, "_bucket")
    # Everything below reads the stored sessions, so they are computed once per batch.
    tagged = spark.read.schema(assigned.schema).parquet(state.sessions).where(F.col("_bucket").isin(touched))

    rows = session_purchase_rows(tagged, carry=["_bucket"])
    ledger_rows = match_ledger(rows, purchases, carry=["_bucket"])
    per_bucket_orphan = F.col("sessionId").isNull() & F.col("purchaseRef").isNull()
    names_purchase = F.col("purchaseRef").isNotNull().alias("_names_purchase")
    attributed = ledger_rows.where(~per_bucket_orphan).select(*ATTRIBUTION_COLUMNS, names_purchase, "_bucket")
    _write_partitions(attributed, state.attribution, "_bucket")
    orphans = (
        tagged.where(F.col("sessionId").isNull())
        .groupBy("_bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when((F.col("eventType") == PURCHASE) & F.col("purchaseId").isNotNull(), F.lit(1))).alias("ids"),
        )
    )
    empty = spark.createDataFrame([(b, 0, 0) for b in touched], "_bucket int, rows long, ids long")
    orphan_stats = empty.join(orphans, "_bucket", "left_anti").unionByName(orphans)
    _write_partitions(orphan_stats, state.orphans, "_bucket")

    # Events without a session count as one group without campaign, also where they name no purchase.
    unattributed = spark.read.schema(orphan_stats.schema).parquet(state.orphans).where(F.col("rows") > 0)
    unattributed = unattributed.select(F.lit("").alias("campaignId"), F.lit("").alias("channelId"), "_bucket")
    stored = spark.read.schema(attributed.schema).parquet(state.attribution)
    rows_by_bucket = stored.unionByName(unattributed, allowMissingColumns=True).where(F.col("_bucket").isin(touched))
    _write_partitions(summarize_attribution(rows_by_bucket), state.summary, "_bucket")


def start_attribution_stream(
    events: DataFrame,
    purchases: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    *,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the job over the streaming ``events`` and the static ``purchases``."""
    state = AttributionState(state_dir)
    writer = (
        events.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, purchases, state, buckets))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_session_assignment(spark: SparkSession, state_dir: str) -> DataFrame:
    """Kept events with their current session ids."""
    return spark.read.parquet(AttributionState(state_dir).sessions).select(*SESSION_COLUMNS)


def read_attribution(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current attribution rows, including the unattributed group's empty row when due."""
    state = AttributionState(state_dir)
    stored = spark.read.parquet(state.attribution).select(*ATTRIBUTION_COLUMNS)
    totals = spark.read.parquet(state.orphans).agg(F.sum("rows").alias("rows"), F.sum("ids").alias("ids"))
    empty_group = totals.where((F.col("rows") > 0) & (F.col("ids") == 0)).select(
        *[F.lit(None).cast(t).alias(c) for c, t in zip(ATTRIBUTION_COLUMNS[:4], ("string", "timestamp", "double", "boolean"))],
        F.lit(None).cast("string").alias("sessionId"),
        F.lit("").alias("campaignId"),
        F.lit("").alias("channelId"),
    )
    return stored.unionByName(empty_group)


def _summary(spark: SparkSession, state_dir: str) -> DataFrame:
    return (
        spark.read.parquet(AttributionState(state_dir).summary)
        .groupBy("campaignId", "channelId")
        .agg(
            F.sum("_exact").alias("_exact"),
            F.sum("_confirmed").alias("_confirmed"),
            F.sum("sessions").alias("sessions"),
        )
    )


def read_campaign_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current exact confirmed revenue per campaign."""
    return (
        _summary(spark, state_dir)
        .where(F.col("_confirmed") > 0)
        .groupBy("campaignId")
        .agg(F.sum("_exact").cast("double").alias("revenue"))
    )


def read_channel_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current distinct sessions per campaign and channel."""
    return _summary(spark, state_dir).select("campaignId", "channelId", F.col("sessions").cast("long").alias("sessions"))
