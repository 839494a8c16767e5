"""Keeping the purchases ledger current."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.sources.schemas import PURCHASES_SCHEMA

_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]


def merge_purchases(ledger: DataFrame, delivery: DataFrame) -> DataFrame:
    """One current row per purchase id found in the ledger or the delivery.

    The current version is the one with the latest time; a missing time counts as
    earliest. Ties go to confirmed before unconfirmed before unknown, then to the
    greatest cost. It is taken whole: its missing values are not filled from older
    versions. Ids are exact text, and rows without one are left out.

    The order is total, so neither the order of rows nor repeats matter, and
    merging a delivery again changes nothing. Versions combine before the
    shuffle, so a purchase that was sent a million times costs one row per task.
    """
    versions = ledger.select(_COLUMNS).unionByName(delivery.select(_COLUMNS)).where(F.col("purchaseId").isNotNull())
    # Structs compare field by field with nulls first, which is the order described above.
    current = F.max(F.struct("purchaseTime", "isConfirmed", "billingCost"))
    return versions.groupBy("purchaseId").agg(current.alias("_current")).select(
        "purchaseId", "_current.purchaseTime", "_current.billingCost", "_current.isConfirmed"
    )
