"""Counts of 64-bit hashes over a corpus, moved between tasks as packed arrays.

Tasks count their own hashes, cut the sorted result into ``parts`` ranges of
the hash and send each range as one row. So a shuffle has a row per task and
range instead of one per hash, and a frequent hash weighs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Hashes that a task holds before it sends them on.
HELD = 4_000_000


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Range number of each hash: its upper 32 bits scaled to ``parts``."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def add_up(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes with their summed counts."""
    if not len(hashes):
        return hashes, counts
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    return hashes[first], np.add.reduceat(counts, first)


def packed(hashes: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row per range that has hashes; hashes must be sorted."""
    part = part_of(hashes, parts).astype(np.int64)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    cuts = list(zip(first, [*first[1:], len(hashes)]))
    return pa.record_batch(
        [
            pa.array(part[first].astype(np.int32)),
            pa.array([hashes[a:b].tobytes() for a, b in cuts], pa.binary()),
            pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in cuts], pa.binary()),
        ],
        names=["part", "hashes", "counts"],
    )


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of all rows, end to end."""
    hashes = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    counts = [np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.concatenate([np.empty(0, np.int64), *counts]).astype(np.int64)


def hash_counts(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], parts: int) -> DataFrame:
    """``part, hashes, counts`` packed per task; group by ``part`` and ``add_up`` to finish."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(hashes_of(batch))
            size += len(held[-1])
            if size >= HELD:
                yield packed(*np.unique(np.concatenate(held), return_counts=True), parts)
                held, size = [], 0
        if size:
            yield packed(*np.unique(np.concatenate(held), return_counts=True), parts)

    return rows.mapInArrow(count, "part int, hashes binary, counts binary")
