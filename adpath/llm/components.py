"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(session: SparkSession) -> str:
    """A folder that driver and executors share: ``spark.checkpoint.dir``, or one in the warehouse."""
    return session.conf.get("spark.checkpoint.dir", None) or f"{session.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def saved(df: DataFrame) -> DataFrame:
    """Writes the rows to the shared folder, so a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``saved``, as a Parquet table: smaller for texts, and later reads take only the columns they need."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def set_aside(documents: DataFrame, *needed: str) -> tuple[DataFrame, dict[str, str]]:
    """The rows with all columns but the needed ones renamed, so that they can't clash with what an operator adds.

    The second value holds the new name of every column.
    """
    names = {name: name if name in needed else f"column {i}" for i, name in enumerate(documents.columns)}
    return documents.withColumnsRenamed(names), names


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has columns ``a`` and ``b`` (any order, repeats and self-links
    allowed; rows with a null are ignored). Returns ``id, component``, one row
    per id that has a link to another id.

    Every round points each id's neighbours at the smallest id around it and
    then each id at its smallest neighbour, until the links form stars around
    the component's smallest id. Rounds grow with the logarithm of the longest
    chain; no id's neighbours are ever gathered in one place.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        spread = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        spread = spread.where("u <> v").distinct()
        floor = spread.groupBy("u").agg(F.min("v").alias("m"))
        pulled = spread.join(floor, "u")
        edges = pulled.select("u", F.col("m").alias("v")).union(pulled.select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = saved(edges.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
