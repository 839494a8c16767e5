"""Finds passages of benchmark items inside documents.

An item is matched by its windows of ``window_words`` words; an item of fewer
words is one window. This is a set join with full containment: a document can
only hold a window if it holds the window's rarest shingle, so that one is the
window's whole join prefix.

1. Shingles of the benchmark are counted in the documents. A window with a
   shingle that no document has is out.
2. Each other window goes under its rarest shingle. Documents send the places
   where such a shingle stands, with the hashes of the words around it.
3. After the join on the shingle, the window must fit between the document's
   ends and equal the words around word by word.

Documents are screened by a bit table of fixed size before anything is
shuffled. A table that fills up only lets more rows through to the exact join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpath.llm.components import saved
from adpath.llm.words import ALPHANUMERIC, find_words, run_hashes, text_bytes, text_slices

SHINGLE = 3
BUCKETS = 1 << 20


def _windows(size: int):
    """Every window of each item with its shingles: hash, and words before it in the window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")), ALPHANUMERIC)
                shingles = {n: dict(zip(at.tolist(), h.view(np.int64).tolist())) for n in range(1, SHINGLE + 1) for h, at in [run_hashes(words, n)]}
                hashes = words.hash.view(np.int64)
                out: dict[str, list] = {"item": [], "words": [], "shingle": [], "before": []}
                for i, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:])):
                    length = min(size, hi - lo)
                    width = min(SHINGLE, length)
                    for start in range(lo, hi - length + 1) if length else ():
                        for before in range(length - width + 1):
                            out["item"].append(i)
                            out["words"].append(hashes[start : start + length])
                            out["shingle"].append(shingles[width][start + before])
                            out["before"].append(before)
                if out["item"]:
                    yield pa.record_batch(
                        [
                            part.column("item_id").take(pa.array(out["item"])),
                            pa.array(out["words"], pa.list_(pa.int64())),
                            pa.array(out["shingle"], pa.int64()),
                            pa.array(out["before"], pa.int32()),
                        ],
                        names=["item_id", "words", "shingle", "before"],
                    )

    return cut


def _buckets(shingles: DataFrame) -> np.ndarray:
    """Bit table of the shingles; at most ``BUCKETS`` numbers come to the driver."""
    table = np.zeros(BUCKETS, bool)
    found = shingles.select((F.col("shingle").bitwiseAND(BUCKETS - 1)).cast("int").alias("bucket")).distinct().toPandas()
    table[found["bucket"].to_numpy()] = True
    return np.packbits(table)


def _screened(words, table: np.ndarray):
    """Shingles of the texts whose bucket is set, and where they begin."""
    for width in range(1, SHINGLE + 1):
        shingles, at = run_hashes(words, width)
        bucket = shingles & np.uint64(BUCKETS - 1)
        hit = (table[bucket >> np.uint64(3)] >> (np.uint64(7) - (bucket & np.uint64(7))).astype(np.uint8)) & 1
        chosen = np.flatnonzero(hit)
        yield width, shingles[chosen].view(np.int64), at[chosen]


def _count_shingles(table: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")), ALPHANUMERIC)
                for _, shingles, _ in _screened(words, table):
                    if len(shingles):
                        values, counts = np.unique(shingles, return_counts=True)
                        yield pa.record_batch([values, counts], names=["shingle", "n"])

    return count


def _send_places(table: np.ndarray, size: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")), ALPHANUMERIC)
                text, hashes = words.text, words.hash.view(np.int64)
                for width, shingles, at in _screened(words, table):
                    if not len(at):
                        continue
                    first, last = words.first[text[at]], words.first[text[at] + 1]
                    lo, hi = np.maximum(first, at - size + width), np.minimum(last, at + size)
                    offsets = np.r_[0, np.cumsum(hi - lo)]
                    around = hashes[np.arange(offsets[-1]) + np.repeat(lo - offsets[:-1], hi - lo)]
                    yield pa.record_batch(
                        [
                            part.column("document").take(pa.array(text[at])),
                            pa.array(shingles),
                            pa.array(at - first),
                            pa.array((at - lo).astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(around)),
                        ],
                        names=["document", "shingle", "place", "left", "around"],
                    )

    return send


def _document() -> Column:
    """What tells documents apart: the id, or the text where there is none. Structs with nulls at the same places are equal."""
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.sha1(F.col("text").cast("binary"))).alias("text_sha1"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Benchmark passages in each document.

    Documents need ``doc_id`` and ``text``, the benchmark ``item_id`` and
    ``text``. Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. Returns ``doc_id, n_words, n_hit, item_ids, contaminated``, one
    row per document row: its words, those inside any matched window, and the
    items (sorted as text) that windows came from. Null and empty texts have no
    words on either side and match nothing. Items with a null id count as hits
    but aren't listed. Documents of one id share their hits; those
    with a null id only if their texts are equal.
    """
    return _searched(documents, benchmark, window_words).drop("document")


def _searched(documents: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """The result of ``find_contamination`` with the ``document`` that each row is about."""
    parts = benchmark.select("item_id", "text").mapInArrow(
        _windows(window_words),
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, words array<bigint>, shingle long, before int",
    )
    parts = saved(parts)
    texts = documents.select(_document().alias("document"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counts = texts.mapInArrow(_count_shingles(_buckets(parts)), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = (
        parts.select("words", "shingle", "before").distinct()
        .join(counts, "shingle", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "before")).alias("key"))
        .where("key.n > 0")
        .select("words", "key.shingle", "key.before")
    )
    rarest = saved(rarest)
    places = texts.mapInArrow(
        _send_places(_buckets(rarest), window_words), f"document struct<doc_id:{id_type},text_sha1:string>, shingle long, place long, left int, around array<bigint>"
    )
    matched = saved(
        places.join(rarest, "shingle")
        .where("left >= before AND slice(around, left - before + 1, size(words)) = words")
        .select("document", (F.col("place") - F.col("before")).alias("start"), F.size("words").alias("length"), "words")
    )
    # Windows sorted by their start: each adds the words that those before it don't reach.
    covered = F.expr(
        """aggregate(sort_array(spans), struct(0L AS hit, 0L AS reach), (done, span) -> struct(
             done.hit + greatest(0L, span.start + span.length - greatest(done.reach, span.start)) AS hit,
             greatest(done.reach, span.start + span.length) AS reach)).hit"""
    )
    hits = matched.groupBy("document").agg(F.collect_set(F.struct("start", "length")).alias("spans")).select("document", covered.alias("n_hit"))
    items = (
        matched.select("document", "words").distinct()
        .join(parts.select("words", "item_id").distinct(), "words")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    return (
        texts.select("document", words.cast("long").alias("n_words"))
        .join(hits.join(items, "document"), "document", "left")
        .select(
            "document",
            "document.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Documents without benchmark passages, with all their columns."""
    found = _searched(documents, benchmark, window_words).where("contaminated").select(F.col("document").alias("_document")).distinct()
    return documents.withColumn("_document", _document()).join(found, "_document", "left_anti").select(documents.columns)
