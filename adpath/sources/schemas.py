"""Fixed schemas of the project's inputs and outputs.

Inputs are always read with these schemas, never inferred, so a malformed file
gives NULL fields instead of a different table shape.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLICKSTREAM_SCHEMA = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventTime", TimestampType()),
        StructField("eventType", StringType()),
        StructField("attributes", StringType()),
    ]
)

PURCHASES_SCHEMA = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", TimestampType()),
        StructField("billingCost", DoubleType()),
        StructField("isConfirmed", BooleanType()),
    ]
)

# The raw purchase feed: the purchases columns as untyped text.
PURCHASE_FEED_SCHEMA = StructType(
    [StructField(f.name, StringType()) for f in PURCHASES_SCHEMA.fields]
)

ATTRIBUTION_COLUMNS = (
    "purchaseId",
    "purchaseTime",
    "billingCost",
    "isConfirmed",
    "sessionId",
    "campaignId",
    "channelId",
)

TOP_CAMPAIGNS_SCHEMA = StructType(
    [StructField("campaignId", StringType()), StructField("revenue", DoubleType())]
)

TOP_CHANNELS_SCHEMA = StructType(
    [StructField("campaignId", StringType()), StructField("topChannel", StringType())]
)


def conform(df, schema):
    """Select the schema's columns by name and cast them to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
