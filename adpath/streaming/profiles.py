"""One current profile per user while the clickstream streams in.

A profile needs distinct opens and purchases over a user's whole history, and late or
re-sent events may not change it wrongly, so no running counter will do. Each
batch is reduced to facts, one row per user and distinct open or purchase, without
payloads. The users of the batch, and no others, then get a new profile from
all of their facts. Profiles are versions: a batch adds its own, and the latest
one of a user is current.

Both tables are partitioned by batch, and a batch writes only its own partitions.
Replaying it after a failure or a restart writes the same rows again, so with the stream's
checkpoint every event counts once.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from adpath.functions.time import time_key
from adpath.operators.events import APP_OPEN, PURCHASE, extract_attributes
from adpath.operators.sessions import SESSION_PREFIX
from adpath.streaming.attribution import DEFAULT_BUCKETS, user_bucket

PROFILE_COLUMNS = ("userId", "last_seen", "sessionId", "campaignId", "channelId", "opens", "purchases")


def user_facts(events: DataFrame) -> DataFrame:
    """One row per user and distinct open, distinct purchase id, or neither, with the latest time."""
    is_open = F.coalesce(F.col("eventType") == APP_OPEN, F.lit(False))
    complete = F.col("campaignId").isNotNull() & F.col("channelId").isNotNull()
    head = F.struct(
        time_key().alias("time"),
        F.col("eventId").alias("event"),
        F.when(complete, F.col("campaignId")).otherwise("").alias("campaign"),
        F.when(complete, F.col("channelId")).otherwise("").alias("channel"),
    )
    return (
        extract_attributes(events)
        .groupBy(
            "userId",
            F.when(is_open, F.col("eventId")).alias("opened"),
            F.when(F.col("eventType") == PURCHASE, F.col("purchaseId")).alias("bought"),
        )
        .agg(F.max("eventTime").alias("seen"), F.max(F.when(is_open, head)).alias("open"))
    )


def profiles_of(facts: DataFrame) -> DataFrame:
    """The profile of every user that has facts; facts may repeat."""
    return (
        facts.groupBy("userId")
        .agg(
            F.max("seen").alias("last_seen"),
            F.max("open").alias("_open"),
            F.count_distinct("opened").alias("opens"),
            F.count_distinct("bought").alias("purchases"),
        )
        .select(
            "userId",
            "last_seen",
            F.concat(F.lit(SESSION_PREFIX), "_open.event").alias("sessionId"),
            F.col("_open.campaign").alias("campaignId"),
            F.col("_open.channel").alias("channelId"),
            "opens",
            "purchases",
        )
    )


def update_profiles(batch: DataFrame, batch_id: int, state_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store a batch's facts and new profiles of its users."""
    spark = batch.sparkSession
    facts_dir, profiles_dir = os.path.join(state_dir, "facts"), os.path.join(state_dir, "profiles")
    new = user_facts(batch).withColumn("_bucket", user_bucket(buckets))
    # Rows of one bucket come together, so a batch adds one file per bucket.
    new.repartition("_bucket").write.mode("overwrite").option("compression", "zstd").partitionBy("_bucket").parquet(f"{facts_dir}/_batch={batch_id}")
    # A batch without rows leaves no file to take the columns from.
    columns = StructType([*new.drop("_bucket").schema.fields, StructField("_batch", LongType()), StructField("_bucket", IntegerType())])
    facts = spark.read.schema(columns).parquet(facts_dir)
    facts = facts.where(F.col("_batch") <= batch_id)
    current = facts.where(F.col("_batch") == batch_id)
    touched = [row._bucket for row in current.select("_bucket").distinct().collect()]
    users = current.select("userId").distinct()
    known = facts.where(F.col("_bucket").isin(touched)).join(users, "userId", "left_semi")
    profiles_of(known).write.mode("overwrite").option("compression", "zstd").parquet(f"{profiles_dir}/_batch={batch_id}")


def start_profile_stream(events: DataFrame, state_dir: str, checkpoint_dir: str, *, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Process what has arrived in the streaming ``events`` and keep the profiles current."""
    return (
        events.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: update_profiles(batch, batch_id, state_dir, buckets))
        .trigger(availableNow=True)
        .start()
    )


def read_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current profile of every user: the one that the user's latest batch wrote."""
    versions = spark.read.parquet(os.path.join(state_dir, "profiles"))
    latest = F.max(F.struct("_batch", *PROFILE_COLUMNS[1:])).alias("_latest")
    return versions.groupBy("userId").agg(latest).select("userId", *[f"_latest.{c}" for c in PROFILE_COLUMNS[1:]])
