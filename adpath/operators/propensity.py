"""Which users will buy soon, learned from what users did so far.

The model is trained as of an earlier day: features come from the weeks before
it, labels from the days between it and the cutoff. The same features, moved on to the
cutoff, then score every user. Nothing at or after the cutoff is read.
Candidate models compete on users that none of them has seen.

The clickstream is read once, into one row per user and day; everything else
works on that table.
"""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpath.functions.time import utc_day
from adpath.operators.engagement import ADD_TO_CART
from adpath.operators.events import APP_OPEN, PURCHASE
from adpath.plans.storage import materialize

# Days of activity that features describe, and days of purchases that labels do.
HISTORY_DAYS = 31
LABEL_DAYS = 14
# Days after the cutoff that the result speaks of.
HORIZON_DAYS = 30
_COUNTS = {"opens": APP_OPEN, "carts": ADD_TO_CART, "purchases": PURCHASE}


def daily_activity(events: DataFrame, before: datetime.date) -> DataFrame:
    """One row per user and UTC day before ``before``, with counts of events by type."""
    day = utc_day(F.col("eventTime"))
    counts = [F.count(F.when(F.col("eventType") == kind, F.lit(1))).alias(name) for name, kind in _COUNTS.items()]
    return events.where(day < F.lit(before)).groupBy("userId", day.alias("day")).agg(F.count(F.lit(1)).alias("events"), *counts)


def features_as_of(activity: DataFrame, day: datetime.date) -> DataFrame:
    """What each user did before a day: one row per user seen by then.

    Counts are rates over the days that the table covers, so a short history
    and a long one give alike values.
    """
    age = F.datediff(F.lit(day), "day")
    past = activity.where(F.col("day") < F.lit(day))
    covered = past.where(age <= HISTORY_DAYS).agg(F.count_distinct("day")).first()[0]

    def rate(value: Column, days: int, name: str) -> Column:
        total = F.coalesce(F.sum(F.when(age <= days, value)), F.lit(0))
        return F.log1p(total * HISTORY_DAYS / max(min(days, covered), 1)).alias(name)

    since = F.least(F.min(age), F.lit(HISTORY_DAYS)) / F.lit(float(max(covered, 1)))
    return past.groupBy("userId").agg(
        *[rate(F.col(name), HISTORY_DAYS, name) for name in ("events", *_COUNTS)],
        rate(F.lit(1), HISTORY_DAYS, "active_days"),
        rate(F.col("opens"), 7, "recent_opens"),
        since.alias("since_active"),
    )


def _candidates() -> list:
    return [
        LogisticRegression(featuresCol="features", regParam=0.01),
        LogisticRegression(featuresCol="features", regParam=0.3),
        GBTClassifier(featuresCol="features", maxDepth=3, maxIter=20, stepSize=0.1, seed=1),
    ]


def _over_horizon(chance: Column) -> Column:
    """A chance learned over ``LABEL_DAYS``, carried to ``HORIZON_DAYS`` at the same daily rate."""
    return (1 - F.pow(1 - chance, F.lit(HORIZON_DAYS / LABEL_DAYS))).alias("probability")


def purchase_propensity(events: DataFrame, cutoff: datetime.date) -> DataFrame:
    """``userId, probability``: the chance that each user seen before the cutoff buys within 30 days from it.

    Without users of both kinds to learn from, everyone gets the share of
    buyers among those there are (0 without any).
    """
    activity = materialize(daily_activity(events, cutoff))
    start = cutoff - datetime.timedelta(days=LABEL_DAYS)
    buyers = activity.where((F.col("day") >= F.lit(start)) & (F.col("purchases") > 0)).select("userId").distinct()
    known = features_as_of(activity, start)
    inputs = known.columns[1:]
    examples = materialize(
        known.join(buyers.withColumn("label", F.lit(1.0)), "userId", "left").fillna(0.0, ["label"])
    )
    wanted = features_as_of(activity, cutoff)
    seen = F.pmod(F.xxhash64("userId"), F.lit(5)) > 0
    kinds = examples.groupBy("label").agg(F.count_if(seen).alias("seen"), F.count_if(~seen).alias("unseen")).collect()
    if len(kinds) < 2 or not all(kind.seen for kind in kinds):
        users = sum(kind.seen + kind.unseen for kind in kinds)
        share = sum(kind.label * (kind.seen + kind.unseen) for kind in kinds) / max(users, 1)
        return wanted.select("userId", _over_horizon(F.lit(float(share))))
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    fitted = [Pipeline(stages=[assembler, model]).fit(examples.where(seen)) for model in _candidates()]
    if all(kind.unseen for kind in kinds):
        area = BinaryClassificationEvaluator(metricName="areaUnderROC")
        best = max(fitted, key=lambda model: area.evaluate(model.transform(examples.where(~seen))))
    else:
        best = fitted[0]
    return best.transform(wanted).select("userId", _over_horizon(vector_to_array(F.col("probability"))[1]))
