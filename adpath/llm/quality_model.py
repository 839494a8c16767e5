"""Scores how good texts are, as learned from labelled documents.

Words get vectors by random indexing: each word has a fixed sparse random
vector, and its meaning is the sum of those of the words that stand next to it
anywhere in the corpus. Words share ``BUCKETS`` places by hash, so the vectors
are one small table however large the corpus is, and integer sums make it the
same in every run. A document is the mean and the spread of its word vectors. A
network of two layers turns them into a chance, and a temperature fitted on
rows that the network has not seen makes that chance match what is observed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.llm.components import written
from adpath.llm.words import ALPHANUMERIC, SPACED, find_words, mix, text_bytes, text_slices

BUCKETS = 1 << 14
DIMENSIONS = 32
#: Places of a word's own random vector that are not zero.
NONZERO = 2
#: Neighbours on each side that a word's vector is made of.
REACH = 2
#: Ranges of buckets that tasks send their sums in.
PARTS = 16
#: Tokens whose vectors a task holds at once.
TOKENS_AT_ONCE = 100_000
WIDTH = 2 * DIMENSIONS + 1

_HIDDEN, _ROUNDS, _BATCH, _STEP, _DECAY = 32, 40, 256, 0.003, 1e-4


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every token, and the number of tokens of each text.

    Tokens are words and single symbols. Words in capitals differ from the same
    words in small letters, and a word that repeats the one before it becomes
    the same token whatever the word is.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, ALPHANUMERIC)
    capital = np.concatenate(([0], np.cumsum((data >= 0x41) & (data <= 0x5A))))
    loud = capital[words.end] - capital[words.start] >= 2
    repeated = np.r_[False, (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])][: len(loud)]
    hashes = np.where(repeated, np.uint64(1), words.hash + loud.astype(np.uint64))
    symbols = np.flatnonzero(ALPHANUMERIC[data] & ~SPACED[data])
    start = np.concatenate([words.start, symbols])
    order = np.argsort(start, kind="stable")
    hashes = np.concatenate([hashes, data[symbols].astype(np.uint64) + np.uint64(2)])[order]
    first = np.searchsorted(start[order], offsets)
    count = np.diff(first)
    return (mix(hashes) % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(count)), count), count


def _own_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the entries of every bucket's random vector."""
    random = np.random.Generator(np.random.PCG64(11))
    return random.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), random.choice([-1, 1], (BUCKETS, NONZERO))


def _add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the random vectors of each word's neighbours over all texts of a task."""
    place, sign = _own_vectors()
    total = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for part in text_slices(batch, "text"):
            bucket, text, _ = _tokens(part.column("text"))
            for reach in range(1, REACH + 1):
                near = np.flatnonzero(text[reach:] == text[:-reach])
                left, right = bucket[near], bucket[near + reach]
                for word, other in ((left, right), (right, left)):
                    for i in range(NONZERO):
                        total += np.bincount(word * DIMENSIONS + place[other, i], sign[other, i], len(total))
    rows = total.astype(np.int64).reshape(PARTS, -1)
    found = np.flatnonzero(rows.any(axis=1))
    yield _sums(found, rows[found])


def _sums(parts, rows) -> pa.RecordBatch:
    return pa.record_batch([pa.array(parts, pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())], names=["part", "sums"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(sums, np.int64)
    yield _sums(list(total), total.values())


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A vector of length 1 for each bucket of words, from every text of the corpus."""
    summed = (
        documents.select("text")
        .mapInArrow(_add_neighbours, "part int, sums binary")
        .repartition(PARTS, "part")
        .mapInArrow(_add_up, "part int, sums binary")
    )
    vectors = np.zeros((PARTS, BUCKETS * DIMENSIONS // PARTS))
    for row in summed.collect():
        vectors[row.part] = np.frombuffer(row.sums, np.int64)
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    # The word's own random vector tells words with equal neighbours apart.
    place, sign = _own_vectors()
    for i in range(NONZERO):
        vectors[np.arange(BUCKETS), place[:, i]] += sign[:, i]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and its length; zeros for a text without words."""
    bucket, text, count = _tokens(column)
    sums = np.zeros((len(count), 2 * DIMENSIONS))
    for lo in range(0, len(bucket), TOKENS_AT_ONCE):
        owner = text[lo : lo + TOKENS_AT_ONCE]
        found = vectors[bucket[lo : lo + TOKENS_AT_ONCE]].astype(np.float64)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sums[owner[first]] += np.add.reduceat(np.hstack([found, found * found]), first, axis=0)
    mean = sums / np.maximum(count, 1)[:, None]
    spread = np.sqrt(np.maximum(mean[:, DIMENSIONS:] - mean[:, :DIMENSIONS] ** 2, 0))
    return np.hstack([mean[:, :DIMENSIONS], spread, np.log1p(count)[:, None]]).astype(np.float32)


class QualityNetwork:
    """Two layers over pooled word vectors, with a temperature on the result."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        """Learns from four fifths of the rows and fits the temperature on the rest.

        Without rows every text gets 0.5; with one label only, a chance near it.
        """
        self.temperature, self.layers = 1.0, None
        if not len(rows):
            return
        random = np.random.Generator(np.random.PCG64(7))
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        rows = (rows - self.mean) / self.scale
        held = np.arange(len(rows)) % 5 == 4
        if len(set(labels[held])) < 2:
            held[:] = False
        train = np.flatnonzero(~held)
        share = (labels[train].sum() + 1) / (len(train) + 2)
        self.layers = [
            random.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], _HIDDEN)),
            np.zeros(_HIDDEN),
            random.normal(0, _HIDDEN**-0.5, _HIDDEN),
            np.array(np.log(share / (1 - share))),
        ]
        first, second = [np.zeros_like(x) for x in self.layers], [np.zeros_like(x) for x in self.layers]
        step = 0
        for _ in range(_ROUNDS):
            for some in np.array_split(random.permutation(train), -(-len(train) // _BATCH)):
                step += 1
                for i, slope in enumerate(self._slopes(rows[some], labels[some])):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                    self.layers[i] = self.layers[i] - _STEP * move
        if held.any():
            margin, label = self._margins(rows[held])[0], labels[held]
            choices = np.geomspace(0.2, 20, 200)
            loss = [np.logaddexp(0, np.where(label == 1, -margin, margin) / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def _margins(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(rows @ self.layers[0] + self.layers[1])
        return inner @ self.layers[2] + self.layers[3], inner

    def _slopes(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        margin, inner = self._margins(rows)
        wrong = (1 / (1 + np.exp(-margin)) - labels) / len(rows)
        back = np.outer(wrong, self.layers[2]) * (1 - inner**2)
        decay = [_DECAY * self.layers[0], 0, _DECAY * self.layers[2], 0]
        return [a + b for a, b in zip([rows.T @ back, back.sum(axis=0), inner.T @ wrong, wrong.sum()], decay)]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row's label is 1."""
        if self.layers is None:
            return np.full(len(rows), 0.5)
        margin = self._margins((rows - self.mean) / self.scale)[0] / self.temperature
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _rows_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, WIDTH)


def score_by_examples(documents: DataFrame, labels: DataFrame, label: str = "quality", max_examples: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the chance that its label is 1.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and the
    column ``label`` with 0 or 1; other labels and labels without a document
    teach nothing. The network learns from at most ``max_examples`` labelled
    documents, those whose hashed ids come first; word vectors come from the whole
    corpus. Only the text counts. A null, empty or blank text is scored as a
    text without words. Without any label all scores are 0.5. Rows without an
    id and repeated ids are scored like others.
    """
    vectors = word_vectors(documents)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = pooled(part.column("text"), vectors)
                yield pa.record_batch([part.column("doc_id"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["doc_id", "row"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = written(documents.select("doc_id", "text").mapInArrow(pool, f"doc_id {id_type}, row binary"))
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    examples = rows.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "row", "label").limit(max_examples).toArrow()
    network = QualityNetwork(_rows_of(examples.column("row")), examples.column("label").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column("doc_id"), network.chances(_rows_of(batch.column("row")))], names=["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {id_type}, score double")
