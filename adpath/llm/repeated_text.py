"""Removes long byte strings that also stand elsewhere in the corpus.

Comparing every suffix of a corpus would move many times its size. So only a
cover sample of suffixes is compared: in each ``length``-byte string, the
``GRAM``-byte substring with the smallest hash. The choice depends on the string
alone, so equal strings are sampled at the same offset, as with a difference
cover, but with a few samples per hundred bytes.

1. All strings that share a sample form a run. Runs are sorted by sample, one
   bucket of samples at a time. A sample that stands alone rules its strings out.
   Runs that are equal as a whole are repeated as a whole.
2. Only where a sample has runs that differ, the strings of each different run
   are compared one by one, again sorted bucket by bucket.
3. Each text gets the spans found in it and is cut.

Which runs need step 2 is sent to the tasks as a bit table of fixed size. A full
table only lets more strings through to the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.llm.components import saved
from adpath.llm.hash_counts import part_of
from adpath.llm.words import mix, text_bytes, text_slices

GRAM = 0.75
#: Text bytes that a task hashes at once. Each takes some 150 bytes of memory, in every worker of an executor.
BLOCK = 1 << 16
#: Runs or strings that a task holds before it sends them on.
HELD = 100_000
TABLE_BITS = 1 << 28
#: Text bytes whose samples one bucket should hold.
BUCKET_BYTES = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(9)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Runs:
    """Strings of ``length`` bytes in a block of texts, grouped by the sample they share."""

    def __init__(self, length: int) -> None:
        self.length, self.gram = length, max(1, int(length * GRAM))
        self.up = _powers(_BASE, BLOCK + length + 1)
        self.down = _powers(pow(_BASE, -1, 1 << 64), BLOCK + length + 1)

    def blocks(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Text, first string, number of strings, sample and content hash of each run, and how to hash strings."""
        ends = offsets[1:]
        for lo in range(0, len(data), BLOCK):
            piece = data[lo : lo + BLOCK + self.length - 1]
            if len(piece) < self.length:
                break
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_VALUES[piece] * self.up[: len(piece)], out=sums[1:])
            strings = len(piece) - self.length + 1
            text = np.repeat(np.arange(len(ends)), np.diff(np.clip(offsets, lo, lo + strings)))
            whole = np.arange(lo, lo + strings) + self.length <= ends[text]
            grams = mix((sums[self.gram :] - sums[: -self.gram]) * self.down[: len(piece) - self.gram + 1])
            chosen = self._smallest(grams, self.length - self.gram + 1)[:strings]
            first = np.flatnonzero(whole & np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]])
            if not len(first):
                continue
            breaks = np.r_[np.flatnonzero(np.r_[False, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | ~whole[1:]]), strings]
            count = breaks[np.searchsorted(breaks, first, side="right")] - first
            end = first + count - 1 + self.length
            place = (chosen[first] - first).astype(np.uint64)
            content = mix(mix((sums[end] - sums[first]) * self.down[first]) + (place << np.uint64(32)) + count.astype(np.uint64))

            def string_hashes(at: np.ndarray, sums=sums) -> np.ndarray:
                return mix((sums[at + self.length] - sums[at]) * self.down[at])

            # 48 bits of each are plenty, as runs are equal only if both are.
            sample, content = (x & np.uint64(0xFFFFFFFFFFFF0000) for x in (grams[chosen[first]], content))
            yield text[first], lo + first - offsets[text[first]], count, sample, content, first, string_hashes

    @staticmethod
    def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
        """Index of the smallest hash in each stretch of this width, the first where equal."""
        n = len(hashes)
        keys = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
        keys[:n] = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
        rows = keys.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        return (np.minimum(behind[: n - width + 1], ahead[width - 1 : n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


_RUN = np.dtype([("sample", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u2"), ("done", "?")])
_STRING = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<u4")])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans with those that touch in one document joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    out = np.zeros(len(doc), _SPAN)
    if not len(doc):
        return out
    change = np.cumsum(np.r_[False, doc[1:] != doc[:-1]])
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(end + change * far) - change * far
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])])
    out = out[: len(new)]
    out["doc"], out["start"], out["end"] = doc[new], start[new], np.maximum.reduceat(end, new)
    return out


def _sent(rows: np.ndarray, key: str, parts: int, spans: np.ndarray) -> pa.RecordBatch:
    part = part_of(rows[key], parts).astype(np.int32)
    order = np.argsort(part, kind="stable")
    rows, part = rows[order], part[order]
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, np.int64)
    # All first bytes of a field, then all second bytes and so on, compress best.
    packs = [
        b"".join(np.ascontiguousarray(rows[a:b][n]).reshape(-1, 1).view(np.uint8).T.tobytes() if b > a else b"" for n in rows.dtype.names)
        for a, b in zip(first, [*first[1:], len(rows)])
    ]
    own = [b""] * len(packs)
    numbers = part[first].tolist()
    if len(spans):
        numbers.append(int(spans["doc"][0] % parts))
        packs.append(b"")
        own.append(spans.tobytes())
    return pa.record_batch([pa.array(numbers, pa.int32()), pa.array(packs, pa.binary()), pa.array(own, pa.binary())], names=["part", "rows", "spans"])


def _received(group: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for pack in group.column("rows").to_pylist():
        rows, at = np.empty(len(pack) // kind.itemsize, kind), 0
        for name in kind.names:
            size = kind[name].itemsize * len(rows)
            planes = np.frombuffer(pack, np.uint8, size, at).reshape(kind[name].itemsize, len(rows))
            rows[name] = np.ascontiguousarray(planes.T).view(kind[name]).ravel()
            at += size
        found.append(rows)
    spans = np.frombuffer(b"".join(group.column("spans").to_pylist()), _SPAN)
    return np.concatenate([np.empty(0, kind), *found]), spans


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(max(0, len(columns[0]) - 1), bool)
    for column in columns:
        same &= column[1:] == column[:-1]
    return np.r_[False, same][: len(columns[0])]


def _run_key(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.uint64)) + start.astype(np.uint64))


def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Spans of each text that are covered by ``length``-byte strings with an equal elsewhere.

    Needs a unique ``doc_id`` and ``text``. Returns ``doc_id, spans``, an array of
    ``(start, end)`` in UTF-8 bytes, for documents that have any; the spans may
    touch or overlap.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // BUCKET_BYTES))

    def located(batches: Iterator[pa.RecordBatch]):
        runs = Runs(length)
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                for text, *rest in runs.blocks(*text_bytes(part.column("text"))):
                    yield ids[text], *rest
        pa.default_memory_pool().release_unused()

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            rows = np.concatenate(held)
            rows = rows[np.lexsort((rows["content"], rows["sample"]))]
            again = _same_as_before(rows["sample"], rows["content"])
            rows["done"] = again | np.r_[again[1:], False]
            done = rows[rows["done"]]
            spans = _merged(done["doc"], done["start"], done["start"].astype(np.int64) + done["count"] - 1 + length)
            return _sent(rows[~again], "sample", parts, spans)

        for doc, start, count, sample, content, _, _ in located(batches):
            rows = np.zeros(len(doc), _RUN)
            rows["doc"], rows["start"], rows["count"], rows["sample"], rows["content"] = doc, start, count, sample, content
            held.append(rows)
            if sum(map(len, held)) > HELD:
                yield flush()
                held = []
        if held:
            yield flush()

    def compare_runs(group: pa.Table) -> pa.Table:
        rows, spans = _received(group, _RUN)
        rows = rows[np.lexsort((rows["content"], rows["sample"]))]
        again = _same_as_before(rows["sample"], rows["content"])
        whole = again | np.r_[again[1:], False][: len(rows)] | rows["done"]
        found = rows[whole & ~rows["done"]]
        spans = np.r_[spans, _merged(found["doc"], found["start"], found["start"].astype(np.int64) + found["count"] - 1 + length)]
        # Samples with different runs, not all of them repeated as a whole.
        sample = np.cumsum(~_same_as_before(rows["sample"])) - 1
        kinds, open_ = np.bincount(sample, ~again), np.bincount(sample, ~whole)
        compare = rows[~again & (kinds[sample] > 1) & (open_[sample] > 0)] if len(rows) else rows
        keys = _run_key(compare["doc"], compare["start"])
        return pa.table({"spans": pa.array([spans.tobytes()], pa.binary()), "keys": pa.array([keys.tobytes()], pa.binary())})

    compared = saved(
        texts.mapInArrow(send_runs, "part int, rows binary, spans binary")
        .groupBy("part").applyInArrow(compare_runs, "spans binary, keys binary")
    )

    pieces = 64

    def split_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.uint64)
            own = (keys % np.uint64(TABLE_BITS)).astype(np.int64) // (TABLE_BITS // pieces)
            yield pa.record_batch(
                [pa.array(range(pieces), pa.int32()), pa.array([keys[own == i].tobytes() for i in range(pieces)], pa.binary())],
                names=["piece", "keys"],
            )

    def set_bits(group: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), np.uint64)
        bits = np.zeros(TABLE_BITS // pieces, bool)
        bits[(keys % np.uint64(TABLE_BITS // pieces)).astype(np.int64)] = True
        return pa.table({"piece": group.column("piece").slice(0, 1), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    table = dict(
        compared.select("keys").mapInArrow(split_keys, "piece int, keys binary")
        .groupBy("piece").applyInArrow(set_bits, "piece int, bits binary").toLocalIterator()
    )
    empty = bytes(TABLE_BITS // pieces // 8)
    wanted = documents.sparkSession.sparkContext.broadcast(b"".join(bytes(table.get(i, empty)) for i in range(pieces)))

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held = np.frombuffer(wanted.value, np.uint8), []
        for doc, start, count, _, _, first, string_hashes in located(batches):
            place = (_run_key(doc, start) % np.uint64(TABLE_BITS)).astype(np.int64)
            open_ = np.flatnonzero((bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1)
            count = count[open_]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            rows = np.zeros(len(step), _STRING)
            rows["hash"] = string_hashes(np.repeat(first[open_], count) + step)
            rows["doc"], rows["start"] = np.repeat(doc[open_], count), np.repeat(start[open_], count) + step
            held.append(rows)
            if sum(map(len, held)) > HELD:
                yield _sent(np.concatenate(held), "hash", parts, np.empty(0, _SPAN))
                held = []
        if held:
            yield _sent(np.concatenate(held), "hash", parts, np.empty(0, _SPAN))

    def compare_strings(group: pa.Table) -> pa.Table:
        rows, _ = _received(group, _STRING)
        rows = rows[np.argsort(rows["hash"])]
        again = _same_as_before(rows["hash"])
        found = rows[again | np.r_[again[1:], False][: len(rows)]]
        spans = _merged(found["doc"], found["start"], found["start"].astype(np.int64) + length)
        return pa.table({"spans": pa.array([spans.tobytes()], pa.binary())})

    more = texts.mapInArrow(send_strings, "part int, rows binary, spans binary").groupBy("part").applyInArrow(compare_strings, "spans binary")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.column("spans").to_pylist():
                spans = np.frombuffer(pack, _SPAN)
                spans = _merged(spans["doc"], spans["start"], spans["end"])
                first = np.flatnonzero(~_same_as_before(spans["doc"]))
                yield pa.record_batch(
                    [
                        pa.array(spans["doc"][first]),
                        pa.array([np.stack([spans["start"][a:b], spans["end"][a:b]]).astype(np.int64).T.tobytes() for a, b in zip(first, [*first[1:], len(spans)])], pa.binary()),
                    ],
                    names=["doc_id", "packed"],
                )

    return (
        compared.select("spans").union(more).mapInArrow(listed, "doc_id long, packed binary")
        .groupBy("doc_id").agg(F.collect_list("packed").alias("packed"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            rows = []
            for packs, at, end in zip(part.column("packed").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own = data[at:end].tobytes()
                spans = np.frombuffer(b"".join(packs or []), np.int64).reshape(-1, 2)
                spans = _merged(np.zeros(len(spans), np.int64), spans[:, 0], spans[:, 1])
                edges = [0, *np.stack([spans["start"], spans["end"]]).T.ravel().tolist(), len(own)]
                kept = b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(own), len(own) - len(kept), len(spans), kept))
            sizes = [pa.array(column, pa.int64()) for column in list(zip(*rows))[:3]]
            kept = pa.array([row[3] for row in rows], pa.binary())
            yield pa.record_batch([part.column("doc_id"), *sizes, kept], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(documents: DataFrame, length: int = 200) -> DataFrame:
    """Cuts every byte covered by a ``length``-byte string that also starts elsewhere, in any text or the same.

    Needs a unique ``doc_id`` and ``text``. Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept``: size before, bytes removed, the removed stretches, and the
    other bytes (a cut can fall inside a character). All copies of a string go.
    Null and empty texts stay empty; texts under ``length`` bytes stay whole.
    """
    spans = repeated_spans(documents, length)
    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
