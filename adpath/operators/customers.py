"""What users are worth, and how long they take to buy."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.functions.money import exact_sum
from adpath.functions.time import time_key
from adpath.operators.engagement import first_attributed_opens
from adpath.operators.events import PURCHASE
from adpath.plans.storage import materialize

GRADES = 5
DAY_MICROS = 24 * 3600 * 1_000_000


def grade_borders(rows: DataFrame, values: dict[str, Column], grades: int = GRADES) -> dict[str, list[tuple]]:
    """For each named value, the least value of every grade given, as ``(grade, value)`` in order.

    A row's grade is ``1 + floor(grades * lower / rows)``, ``lower`` being the number of
    rows with a strictly lower value. No task sorts all rows: equal values are counted first, the
    distinct ones are cut into ranges, and each range starts from the counts of those before it.
    At most ``grades`` rows a value reach the driver.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("name"), value.cast("decimal(38,6)").alias("value")) for name, value in values.items()])
    counts = rows.select(F.inline(cells)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    # The ranges come from a sample, so they are stored before two branches read them.
    ranges = materialize(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()))
    parts = Window.partitionBy("name")
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("name", "part").agg(F.sum("n").alias("size")).select(
        "name", "part", F.sum("size").over(parts).alias("total"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("n").over(within), F.lit(0))
    graded = ranges.withColumn("lower", lower).join(offsets, ["name", "part"]).select(
        "name", "value", F.expr(f"1 + ({grades} * (before + lower)) div total").alias("grade")
    )
    borders = {name: [] for name in values}
    for row in graded.groupBy("name", "grade").agg(F.min("value").alias("value")).orderBy("grade").collect():
        borders[row["name"]].append((row["grade"], row["value"]))
    return borders


def customer_scores(extracted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Paying users with their last purchase, number of purchases and revenue, each graded 1 to 5.

    ``ledger`` has one row per purchase id. A confirmed purchase counts once for every user with
    an event that names it. A missing time of purchase is lower than all others.
    """
    named = extracted.where((F.col("eventType") == PURCHASE) & F.col("purchaseId").isNotNull()).select("userId", "purchaseId").distinct()
    paid = named.join(ledger.where("isConfirmed").drop("isConfirmed"), "purchaseId")
    users = materialize(
        paid.groupBy("userId").agg(
            F.max("purchaseTime").alias("last_purchase"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(exact_sum(F.col("billingCost")), F.lit(0)).alias("_exact"),
        )
    )
    values = {"recency_score": time_key("last_purchase"), "frequency_score": F.col("purchases"), "revenue_score": F.col("_exact")}
    scores = []
    for name, borders in grade_borders(users, values).items():
        reached = [F.when(values[name] >= F.lit(value), F.lit(grade)) for grade, value in reversed(borders)]
        scores.append(F.coalesce(*reached, F.lit(1)).cast("int").alias(name))
    return users.select("userId", "last_purchase", "purchases", F.col("_exact").cast("double").alias("revenue"), *scores)


def time_to_first_purchase(extracted: DataFrame, end: datetime.datetime) -> DataFrame:
    """Per campaign and day since a user's first attributed open: who could still buy, who did, who waits.

    ``waiting`` is the Kaplan-Meier estimate of the share of users who haven't bought by then. Users who
    don't buy before ``end`` count as long as they were seen. Days are whole periods of 24 hours.
    """
    seen = extracted.where(F.col("eventTime") < F.lit(end))
    first = first_attributed_opens(seen)
    bought = (
        seen.where(F.col("eventType") == PURCHASE)
        .join(first, "userId")
        .where(F.col("eventTime") >= F.col("_first.eventTime"))
        .groupBy("userId")
        .agg(F.min("eventTime").alias("_bought"))
    )
    waited = F.unix_micros(F.coalesce("_bought", F.lit(end))) - F.unix_micros("_first.eventTime")
    days = (
        first.join(bought, "userId", "left")
        .groupBy(F.col("_first.campaignId").alias("campaignId"), F.floor(waited / DAY_MICROS).cast("int").alias("day"))
        .agg(F.count(F.lit(1)).alias("_users"), F.count("_bought").alias("buyers"))
    )
    by_day = Window.partitionBy("campaignId").orderBy("day")
    at_risk = F.sum("_users").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        days.withColumn("at_risk", at_risk)
        .where(F.col("buyers") > 0)
        .withColumn("waiting", F.product(1 - F.col("buyers") / F.col("at_risk")).over(by_day))
        .select("campaignId", "day", "at_risk", "buyers", "waiting")
    )
