"""Storing intermediate results, so a failure does not redo the whole chain.

Tables go to the folder that ``spark.checkpoint.dir`` names, else to the
warehouse; driver and executors share both. Reading a stored table back cuts
the lineage: a lost executor costs a re-read, not a recomputation.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_path(spark: SparkSession, name: str) -> str:
    """The path of this name in the shared folder, the same in every run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"


def new_table_path(spark: SparkSession, name: str) -> str:
    """An unused path for a table in the shared folder."""
    return shared_path(spark, f"{name}-{uuid4().hex}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame over it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame over the stored result."""
    return write_table(df, new_table_path(df.sparkSession, "stage"))
