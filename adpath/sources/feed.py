"""Typing a raw purchase feed by the purchases schema.

A feed delivers purchases as text. Each field is typed by a strict rule;
a field that fails its rule becomes NULL and the raw row is also sent to a
quarantine table for follow-up, so no delivery is lost and no bad value
reaches the ledger. Copies of the header line are dropped. Everything is a
row-local projection: the feed is typed in a single pass without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpath.sources.schemas import PURCHASES_SCHEMA

FEED_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]

# yyyy-MM-dd HH:mm:ss with a two-digit hour, minute and second.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
# An optional sign, digits and an optional fraction.
COST_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
TRUE_TEXT = "true"
FALSE_TEXT = "false"


def _filled(field: Column) -> Column:
    return field.isNotNull() & (field != "")


def typed_time(field: Column) -> Column:
    """UTC timestamp of an exact ``yyyy-MM-dd HH:mm:ss`` text with a real date."""

    def part(i: int) -> Column:
        return F.regexp_extract(field, TIME_PATTERN, i).cast("int")

    return F.when(
        field.rlike(TIME_PATTERN),
        F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC")),
    )


def typed_cost(field: Column) -> Column:
    """The number in a plain decimal text, ignoring surrounding spaces."""
    trimmed = F.trim(field)
    return F.when(trimmed.rlike(COST_PATTERN), trimmed.cast("double"))


def typed_flag(field: Column) -> Column:
    """true or false, ignoring case but not spaces."""
    lowered = F.lower(field)
    return F.when(lowered == TRUE_TEXT, F.lit(True)).when(lowered == FALSE_TEXT, F.lit(False))


def drop_header_rows(feed: DataFrame) -> DataFrame:
    """Remove rows that repeat the header line (every field equals its column name)."""
    is_header = F.lit(True)
    for name in FEED_COLUMNS:
        is_header = is_header & F.coalesce(F.col(name) == name, F.lit(False))
    return feed.where(~is_header)


def _with_types(feed: DataFrame) -> DataFrame:
    return drop_header_rows(feed).select(
        *FEED_COLUMNS,
        typed_time(F.col("purchaseTime")).alias("_time"),
        typed_cost(F.col("billingCost")).alias("_cost"),
        typed_flag(F.col("isConfirmed")).alias("_flag"),
    )


def _failed() -> Column:
    return (
        (_filled(F.col("purchaseTime")) & F.col("_time").isNull())
        | (_filled(F.col("billingCost")) & F.col("_cost").isNull())
        | (_filled(F.col("isConfirmed")) & F.col("_flag").isNull())
    )


def type_purchase_feed(feed: DataFrame) -> DataFrame:
    """The feed typed as purchases; untypable fields become NULL."""
    return _with_types(feed).select(
        "purchaseId",
        F.col("_time").alias("purchaseTime"),
        F.col("_cost").alias("billingCost"),
        F.col("_flag").alias("isConfirmed"),
    )


def quarantine_purchase_feed(feed: DataFrame) -> DataFrame:
    """Raw feed rows with at least one non-empty field that failed to type."""
    return _with_types(feed).where(_failed()).select(*FEED_COLUMNS)


def ingest_purchase_feed(feed: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write the typed feed and its quarantine as Parquet tables (replacing them)."""
    type_purchase_feed(feed).write.mode("overwrite").parquet(typed_path)
    quarantine_purchase_feed(feed).write.mode("overwrite").parquet(quarantine_path)
