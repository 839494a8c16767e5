"""Turns raw documents into a training mix: ``run(spark, data_dir)``.

Stages run in order, each over all rows that the one before kept. Their results
are written as Parquet, so a stage that fails can start again from its input.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.llm.components import shared_folder
from adpath.llm.decontaminate import drop_contaminated
from adpath.llm.line_dedup import drop_common_lines
from adpath.llm.mixing import draw_mix
from adpath.llm.near_dedup import drop_near_duplicates
from adpath.llm.quality import drop_poor_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Short texts stay if they are clean; only those without words fail for their length."""
    return drop_poor_documents(docs, min_words=1)


def remove_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts that are mostly common lines stay whole: they are copies, of which the next stage keeps one."""
    shortened = drop_common_lines(docs, min_left_percent=50)
    return shortened.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return draw_mix(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("common_lines", remove_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the mix."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
