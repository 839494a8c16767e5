"""The text operators applied to the tables of a data folder.

Each function takes a session and a folder of Parquet tables and returns one
row per document or page with what the operator decided about it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.llm.components import shared_folder
from adpath.llm.decontaminate import find_contamination
from adpath.llm.hard_negatives import mine_hard_negatives
from adpath.llm.html_text import extract_main_text
from adpath.llm.line_dedup import drop_common_lines
from adpath.llm.lm_scoring import score_texts
from adpath.llm.mixing import mix_sources
from adpath.llm.near_dedup import near_duplicate_groups
from adpath.llm.pii import KINDS, find_personal_data
from adpath.llm.quality import score_quality
from adpath.llm.quality_model import score_by_examples
from adpath.llm.repeated_text import remove_repeated_text
from adpath.llm.resampling import resample_documents
from adpath.llm.warc import read_warc, write_warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on runs of four words."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because ten documents share them, and a digest of the rest."""
    kept = drop_common_lines(_table(spark, data_dir, "documents"), min_documents=10, min_key_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return score_quality(_table(spark, data_dir, "documents"), min_words=20, max_repeat_percent=30)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand inside passages of ten benchmark words, and the items they come from."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window_words=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    mixed = mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), amount=1.5, max_repeats=2)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents by a model that a seventh of them, chosen by a checksum of the id, is held out from."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when all strings of 200 bytes that stand twice or more are cut."""
    cut = remove_repeated_text(_table(spark, data_dir, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of exact finds, and all spans as ``kind:start:end``."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def written(span: Column) -> Column:
        return F.concat_ws(":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(spans), written), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    spans = joined(F.concat("exact", "added")).alias("spans")
    return found.select("doc_id", *counts, F.sha2(joined(F.col("exact")), 256).alias("base_sha256"), spans)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives in the shared folder and lists the records read back from them."""
    folder = f"{shared_folder(spark)}/warc-{uuid4().hex}"
    write_warc(_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is good, by a model that a fifth of the labels, chosen by a checksum of the id, is held out from."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scored = score_by_examples(documents, labels.where(~held_out), label="quality")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    A seventh of the labels is moved on by one of ten, so vectors that are alike also carry different labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=5, min_percent=80, max_percent=100)


def documents_like_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a quarter of the documents, those most like the benchmark texts first."""
    return resample_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=25, min_words=20, most_words=2)
