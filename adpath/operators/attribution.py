"""Crediting purchases to sessions.

Every session row is kept. A row with a purchase id is matched with the
ledger rows of that id; rows without an id never take part in the join. That
split matters at scale: sessions without purchases are the majority, and
sending all of them to the join would pile NULL keys into one task. Catalyst
picks broadcast or sort-merge for the keyed part from the ledger's runtime
size, and adaptive execution splits a hot purchase id on the session side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpath.functions.money import exact_sum
from adpath.sources.schemas import ATTRIBUTION_COLUMNS, PURCHASES_SCHEMA

_LEDGER_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]


def match_ledger(session_rows: DataFrame, purchases: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The attribution plus ``purchaseRef``, the session row's own purchase id.

    ``purchaseId`` is the ledger's id (NULL when nothing matched), so
    ``purchaseRef`` is what tells a dangling reference from a session
    without purchases. ``carry`` names extra session-row columns to keep.
    """
    sessions = session_rows.select(
        "sessionId", "campaignId", "channelId", F.col("purchaseId").alias("purchaseRef"), *carry
    )
    ledger = purchases.where(F.col("purchaseId").isNotNull()).select(*_LEDGER_COLUMNS)
    keyed = sessions.where(F.col("purchaseRef").isNotNull()).join(
        ledger, F.col("purchaseRef") == F.col("purchaseId"), "left"
    )
    unkeyed = sessions.where(F.col("purchaseRef").isNull()).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in PURCHASES_SCHEMA.fields],
        "sessionId",
        "campaignId",
        "channelId",
        "purchaseRef",
        *carry,
    )
    return keyed.select(*ATTRIBUTION_COLUMNS, "purchaseRef", *carry).unionByName(unkeyed)


def attribute_purchases(session_rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """Left join of session rows with the ledger on ``purchaseId`` (exact text).

    One output row per matching ledger row (repeats and corrections each
    match), or one row with NULL purchase columns when there is none,
    including rows whose id is NULL. Ledger rows named by no session row are
    left out. Columns: the ledger's four, then ``sessionId``, ``campaignId``
    and ``channelId``.
    """
    return match_ledger(session_rows, purchases).select(*ATTRIBUTION_COLUMNS)


def confirmed_purchases(attribution: DataFrame) -> DataFrame:
    """Attribution rows whose purchase is confirmed; false and NULL are dropped."""
    return attribution.where(F.col("isConfirmed"))


def confirmed_revenue_pairs(
    session_rows: DataFrame,
    purchases: DataFrame,
    *,
    by: Sequence[str] = ("campaignId", "channelId"),
    ledger_by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Confirmed revenue per (campaign, channel) of the attribution, without its row join.

    Equal to ``confirmed_pairs(confirmed_purchases(attribute_purchases(...)))``
    but the row-level join never happens: session rows collapse to a count
    per (campaign, channel, purchase id) and the confirmed ledger to an exact
    cost sum and row counts per purchase id, each combining before its
    shuffle. The join then meets at most one ledger row per id, so an id
    repeated millions of times on both sides costs one product per
    (campaign, channel), not a row per pair of repeats. Sums stay exact: a
    decimal cost sum times a count is a decimal of the same scale.

    ``by`` names the session-row columns to group by; ``ledger_by`` maps
    further output columns to expressions over ledger rows, such as the day
    of purchase. Columns: those keys, ``_exact``, ``orders`` (priced rows)
    and ``_confirmed`` (rows).
    """
    ledger_keys = [expression.alias(name) for name, expression in (ledger_by or {}).items()]
    references = (
        session_rows.where(F.col("purchaseId").isNotNull())
        .groupBy(*by, "purchaseId")
        .agg(F.count(F.lit(1)).alias("_refs"))
    )
    ledger = (
        purchases.where(F.col("isConfirmed") & F.col("purchaseId").isNotNull())
        .groupBy("purchaseId", *ledger_keys)
        .agg(
            exact_sum(F.col("billingCost")).alias("_cost"),
            F.count("billingCost").alias("_priced"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return (
        references.join(ledger, "purchaseId")
        .groupBy(*by, *(ledger_by or {}))
        .agg(
            F.sum(F.col("_cost") * F.col("_refs")).alias("_exact"),
            F.sum(F.col("_priced") * F.col("_refs")).alias("orders"),
            F.sum(F.col("_rows") * F.col("_refs")).alias("_confirmed"),
        )
    )
