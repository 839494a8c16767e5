"""Draws the documents that look most like a target collection.

Texts are compared by their runs of words, each run counted in one of a fixed
number of buckets by its CRC-32. A bucket gains weight where the target uses it
more often than the documents do; a document weighs as much as its runs do on
average, and random noise of the right shape (Gumbel) turns the highest scores into
a random draw by weight without replacement.

Every text is read once. Its words, joined by single spaces, are one stream of
bytes with a running CRC, and the CRC of any run follows from the running
values at its two ends: the part before the run is shifted to the run's end,
which is linear in its bits, and cancels out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpath.llm.components import saved, written
from adpath.llm.words import ALPHANUMERIC, text_bytes, text_slices

SPACE = 0x20
_ONES = np.uint32(0xFFFFFFFF)


def _byte_steps() -> np.ndarray:
    """What each value of the low byte adds when a CRC register takes a zero byte."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = (values >> np.uint32(1)) ^ np.where(values & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return values


_STEPS = _byte_steps()


class _Shift:
    """Takes CRC registers over 2**k zero bytes, through one table per register byte."""

    def __init__(self, tables: np.ndarray):
        self.tables = tables

    def __call__(self, state: np.ndarray) -> np.ndarray:
        t = self.tables
        return t[0, state & 0xFF] ^ t[1, (state >> 8) & 0xFF] ^ t[2, (state >> 16) & 0xFF] ^ t[3, state >> 24]


def _shifts() -> list[_Shift]:
    single = np.arange(256, dtype=np.uint32)
    tables = np.stack([single << np.uint32(8 * k) for k in range(4)])
    shifts = [_Shift(_STEPS[tables & 0xFF] ^ (tables >> np.uint32(8)))]
    while len(shifts) < 40:
        shifts.append(_Shift(shifts[-1](shifts[-1].tables)))
    return shifts


_SHIFTS = _shifts()


def _shifted(state: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each register after as many zero bytes as its length says."""
    state = state.copy()
    for k in range(int(length.max()).bit_length() if len(length) else 0):
        some = np.flatnonzero((length >> k) & 1)
        state[some] = _SHIFTS[k](state[some])
    return state


def running_crcs(data: np.ndarray) -> np.ndarray:
    """CRC register after each number of bytes, from 0 to all, begun with 0.

    The stream is cut into lanes that are worked on side by side. The first
    pass finds what each lane adds, the second begins each lane with what stands
    before it.
    """
    lane = max(1, int(len(data) ** 0.5))
    lanes = -(-len(data) // lane)
    columns = np.zeros((lanes, lane), np.uint8)
    columns.reshape(-1)[: len(data)] = data
    columns = np.ascontiguousarray(columns.T)
    state = np.zeros(lanes, np.uint32)
    for column in columns:
        state = _STEPS[(state ^ column) & 0xFF] ^ (state >> np.uint32(8))
    begin = np.zeros(lanes, np.uint32)
    for i in range(1, lanes):
        begin[i] = _shifted(begin[i - 1 : i], np.array([lane]))[0] ^ state[i - 1]
    out, state = np.zeros((lane, lanes), np.uint32), begin
    for i, column in enumerate(columns):
        state = out[i] = _STEPS[(state ^ column) & 0xFF] ^ (state >> np.uint32(8))
    return np.concatenate([np.zeros(1, np.uint32), out.T.reshape(-1)[: len(data)]])


def run_crcs(column: pa.Array, most_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``most_words`` words, its text's number, and each text's number of words.

    A-Z count as a-z. Runs of one length come together, in the order of the texts.
    """
    # A space behind each text keeps its last word apart from the next text.
    column = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    data, offsets = text_bytes(column)
    word = ~ALPHANUMERIC[data]
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    keep = word.copy()
    keep[ends] = True
    owner = np.searchsorted(offsets, ends, side="left") - 1
    count = np.bincount(owner, minlength=len(column))
    capital = (data >= 0x41) & (data <= 0x5A)
    joined = np.where(word, np.where(capital, data | 0x20, data), SPACE).astype(np.uint8)[keep]
    end = np.flatnonzero(joined == SPACE)
    start = np.r_[0, end[:-1] + 1][: len(end)]
    state = running_crcs(joined)
    crcs, texts = [], []
    for n in range(1, most_words + 1):
        last = np.arange(n - 1, len(end))
        last = last[owner[last] == owner[last - n + 1]]
        a, b = start[last - n + 1], end[last]
        crcs.append(state[b] ^ _shifted(state[a] ^ _ONES, b - a) ^ _ONES)
        texts.append(owner[last])
    return np.concatenate(crcs), np.concatenate(texts), count


def _bucket_rows(id_type: str, most_words: int, buckets: int):
    """Per text: its id, number of words, and the bucket of each of its runs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                crcs, texts, count = run_crcs(part.column("text"), most_words)
                order = np.argsort(texts, kind="stable")
                bucket = (crcs[order] % np.uint32(buckets)).astype(np.uint32 if buckets > 1 << 16 else np.uint16)
                first = np.searchsorted(texts[order], np.arange(part.num_rows + 1))
                packed = [bucket[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.record_batch([part.column("doc_id"), count, pa.array(packed, pa.binary())], names=["doc_id", "n_words", "buckets"])

    return read, f"doc_id {id_type}, n_words long, buckets binary"


def _bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket holds; tasks send one number per bucket."""
    kind = np.uint32 if buckets > 1 << 16 else np.uint16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch([found, total[found]], names=["bucket", "n"])

    summed = rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets)
    counts[summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    return counts


def resample_documents(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    most_words: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Weighs every document by its likeness to the target texts and draws ``percent`` of the long enough ones.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` only ``text``.
    Returns one row per document: ``doc_id, n_features`` (runs of 1 to
    ``most_words`` words), ``weight`` (thousandths of a natural logarithm),
    ``score`` (weight plus noise that the id and ``seed`` fix), and ``rank``, from
    1, for the drawn ones, else null. Equal scores are ranked by id. Documents of
    fewer than ``min_words`` words are never drawn. A null or empty text has no
    runs and weighs 0. A null id draws its noise as an empty id and is ranked
    first among equals; rows with one id share their noise.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    read, schema = _bucket_rows(id_type, most_words, buckets)
    rows = written(documents.select("doc_id", "text").mapInArrow(read, schema))
    read_target, target_schema = _bucket_rows("long", most_words, buckets)
    target_rows = target.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(read_target, target_schema)
    s, t = _bucket_counts(rows, buckets), _bucket_counts(target_rows, buckets)
    gains = np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)
    kind = np.uint32 if buckets > 1 << 16 else np.uint16

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_buffer(), kind) for packed in batch.column("buckets")]
            number = [len(x) for x in found]
            weight = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in found]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(number, pa.int64()), pa.array(weight, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    weighed = rows.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).withColumn("long_enough", F.col("n_words") >= min_words)
    return _ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Adds ``rank`` to the best rows that are long enough; rows are sorted in slices, none in a single task."""
    by_score = scored.orderBy(F.desc("long_enough"), F.desc("score"), "doc_id", "n_features")
    placed = saved(by_score.withColumn("place", F.monotonically_increasing_id()))
    slice_of = F.shiftright("place", 33)
    # One row per slice of the sort, so their sums fit one task.
    slices = placed.groupBy(slice_of.alias("slice")).agg(F.count("*").alias("n"), F.count_if("long_enough").alias("fit"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "slice",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.floor(F.sum("fit").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    rank = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("slice", slice_of).join(F.broadcast(offsets), "slice").withColumn("rank", F.when(F.col("long_enough") & (rank <= F.col("drawn")), rank))
