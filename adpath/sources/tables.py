"""Loading the project's tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table: ``app_events`` (the
clickstream), ``purchases`` (the ledger) and ``purchase_feed`` (raw purchase
deliveries as text). Loaders project and cast to the fixed schemas, so
Catalyst prunes every other column at the scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from adpath.sources.schemas import (
    CLICKSTREAM_SCHEMA,
    PURCHASE_FEED_SCHEMA,
    PURCHASES_SCHEMA,
    conform,
)

CLICKSTREAM_TABLE = "app_events"
PURCHASES_TABLE = "purchases"
PURCHASE_FEED_TABLE = "purchase_feed"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, CLICKSTREAM_TABLE), CLICKSTREAM_SCHEMA)


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, PURCHASES_TABLE), PURCHASES_SCHEMA)


def load_purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, PURCHASE_FEED_TABLE), PURCHASE_FEED_SCHEMA)
