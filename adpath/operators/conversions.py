"""Confirmed purchases reported to the advertising channels that led to them.

A purchase counts once, for the session of the first event that names it.
Events combine per purchase before their shuffle, so an id sent a million
times costs one row per task.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.operators.events import PURCHASE

CONVERSION_SCHEMA = "purchaseId string, channelId string, campaignId string, eventTime timestamp, billingCost double"
# Folder names have at most 255 bytes, and escaping makes three of one.
LONGEST_FOLDER_BYTES = 80


def channel_conversions(tagged: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per confirmed purchase that a channel's session led to.

    ``tagged`` are events with their session's campaign and channel, ``ledger``
    has one row per purchase id. Of several events that name a purchase only
    the first counts, by time (missing last) and event id. A purchase whose first event has no
    session, or one without a channel, is left out.
    """
    order = F.struct(F.isnull("eventTime").alias("untimed"), "eventTime", "eventId", "sessionId", "sessionCampaignId", "sessionChannelId")
    first = (
        tagged.where((F.col("eventType") == PURCHASE) & F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(F.min(order).alias("_event"))
        .where(F.col("_event.sessionId").isNotNull() & (F.col("_event.sessionChannelId") != ""))
    )
    return first.join(ledger.where("isConfirmed").select("purchaseId", "billingCost"), "purchaseId").select(
        "purchaseId",
        F.col("_event.sessionChannelId").alias("channelId"),
        F.col("_event.sessionCampaignId").alias("campaignId"),
        "_event.eventTime",
        "billingCost",
    )


def export_by_channel(conversions: DataFrame, folder: str) -> str:
    """Write a new export, one folder per channel, which replaces the earlier one; returns its version.

    Exports lie side by side in ``folder``, and one counts from the moment it is
    entered in the list of versions, after its last file. Readers never see
    half an export, a stopped run leaves the earlier one in force, and what was billed
    stays on record. Folders are named after the channel id, or its SHA-256
    if that is too long; the files hold the id as it is.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    name = F.when(F.octet_length("channelId") <= LONGEST_FOLDER_BYTES, F.col("channelId")).otherwise(F.sha2("channelId", 256))
    # Rebalancing gives a small channel one file and splits a large one.
    rows = conversions.withColumn("channel", name).hint("rebalance", "channel")
    rows.write.partitionBy("channel").parquet(f"{folder}/{version}")
    spark = conversions.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return version


def read_export(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """The rows of an export: the one in force, or an earlier ``version``."""
    version = version or spark.read.parquet(f"{folder}/versions").agg(F.max("version")).first()[0]
    return spark.read.schema(CONVERSION_SCHEMA).parquet(f"{folder}/{version}").drop("channel")
