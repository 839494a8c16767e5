"""CSV inputs and report outputs.

Inputs are read with a fixed schema bound by position (the header line is
skipped, never trusted), doubled-quote escaping and ``yyyy-MM-dd HH:mm:ss``
times. Parsing is permissive: a field that does not fit its type becomes NULL
and the row is kept. Files are read split-parallel; nothing forces
multi-line parsing, which would turn every file into one task.

Reports are written as one CSV file with a header. Quotes inside values are
escaped by doubling them, the same convention the reader uses, so a report
reads back to the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adpath.sources.schemas import CLICKSTREAM_SCHEMA, PURCHASES_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_TIME_ZONE = "UTC"


def read_csv(
    spark: SparkSession,
    path,
    schema: StructType,
    *,
    timestamp_format: str = TIMESTAMP_FORMAT,
    time_zone: str = DEFAULT_TIME_ZONE,
    **options,
) -> DataFrame:
    """Read CSV files with a header line and a fixed, positional schema."""
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", timestamp_format)
        .option("timeZone", time_zone)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_clickstream_csv(spark: SparkSession, path, **options) -> DataFrame:
    """The five-column clickstream: userId, eventId, eventTime, eventType, attributes."""
    return read_csv(spark, path, CLICKSTREAM_SCHEMA, **options)


def read_purchases_csv(spark: SparkSession, path, **options) -> DataFrame:
    """The four-column ledger: purchaseId, purchaseTime, billingCost, isConfirmed."""
    return read_csv(spark, path, PURCHASES_SCHEMA, **options)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = True,
    timestamp_format: str = TIMESTAMP_FORMAT,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> None:
    """Replace the folder ``path`` with ``df`` as CSV with a header.

    ``single_file`` merges the (small) report into one part file without a
    shuffle, which keeps the row order of a sorted report. Every value is
    quoted with inner quotes doubled, so commas, quotes and surrounding
    spaces survive; NULL and '' both read back as NULL.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", timestamp_format)
        .option("timeZone", time_zone)
        .csv(path)
    )
