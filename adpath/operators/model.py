"""A model of whether a purchase gets confirmed.

One example per purchase id with a known outcome (any ledger row confirmed
means confirmed). Features come from the purchase (cost, billing hour and day)
and from the session rows that name it (campaign and channel of the session),
never from the outcome itself. The model is a Spark ML logistic regression:
training is a distributed gradient method over the partitions, and scoring is
a row-local projection.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.functions.time import utc_hour
from adpath.plans.storage import materialize

# Category given to purchases that no session row names.
UNREFERENCED = "<none>"
# Category standing for the unattributed id '' (ML attribute names cannot be empty).
UNATTRIBUTED = "<unattributed>"


# Width of the vector that cost bands, campaigns and channels are hashed into.
HASHED_FEATURES = 4096


def _category(value):
    return F.when(value.isNull(), F.lit(UNREFERENCED)).when(value == "", F.lit(UNATTRIBUTED)).otherwise(value)


def purchase_examples(purchases: DataFrame, session_rows: DataFrame) -> DataFrame:
    """One row per purchase id with a known outcome: ``label`` and raw features."""
    outcomes = (
        purchases.groupBy("purchaseId")
        .agg(
            F.max(F.col("isConfirmed").cast("int")).alias("_label"),
            F.max("billingCost").alias("cost"),
            F.min("purchaseTime").alias("time"),
        )
        .where(F.col("_label").isNotNull())
    )
    sources = (
        session_rows.where(F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(F.max(F.struct("campaignId", "channelId")).alias("_source"))
    )
    return outcomes.join(sources, "purchaseId", "left").select(
        "purchaseId",
        F.col("_label").cast("double").alias("label"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        F.log1p(F.greatest(F.coalesce(F.col("cost"), F.lit(0.0)), F.lit(0.0))).alias("log_cost"),
        (F.col("cost") == 0).cast("double").alias("zero_cost"),
        F.col("cost").isNull().cast("double").alias("no_cost"),
        F.coalesce(F.hour(utc_hour(F.col("time"))), F.lit(-1)).cast("double").alias("hour"),
        F.col("time").isNull().cast("double").alias("no_time"),
        F.when(F.col("cost").isNull(), F.lit("none"))
        .otherwise(F.floor(F.log1p(F.greatest(F.col("cost"), F.lit(0.0))) * 4).cast("string"))
        .alias("cost_band"),
        _category(F.col("_source.campaignId")).alias("campaign"),
        _category(F.col("_source.channelId")).alias("channel"),
    ).fillna(0.0, ["zero_cost"])


def confirmation_pipeline() -> Pipeline:
    categorical = ["cost_band", "campaign", "channel"]
    numeric = ["cost", "log_cost", "zero_cost", "no_cost", "hour", "no_time"]
    return Pipeline(
        stages=[
            # Hashed, so no list of all campaigns and channels passes the driver.
            FeatureHasher(inputCols=categorical, outputCol="categories", numFeatures=HASHED_FEATURES),
            VectorAssembler(inputCols=[*numeric, "categories"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001, standardization=True),
        ]
    )


def confirmation_model(purchases: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Train on every labelled purchase and return ``(purchaseId, probability)`` for each.

    The examples (one row per purchase) are materialized once, so the fitting
    passes read them instead of re-running the attribution.
    """
    examples = materialize(purchase_examples(purchases, session_rows))
    model = confirmation_pipeline().fit(examples)
    return model.transform(examples).select(
        "purchaseId", vector_to_array(F.col("probability"))[1].alias("probability")
    )
