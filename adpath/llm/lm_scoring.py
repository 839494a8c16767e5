"""Scores texts with a bigram model kept in a log-frequency Bloom filter.

The filter holds words and word pairs with their counts on a logarithmic scale:
an entry of level q is stored q times, once for each level up to its own, and a
lookup asks level after level until one is missing. The filter knows no entry by
name, so it needs a few bits per entry and fits every worker.

It grows with the distinct words and pairs of the corpus. Past
``max_filter_mb`` workers hold only the answers for the most frequent entries.
Texts then send the other words and pairs to the filter's pieces in a shuffle by
hash, each once per slice of texts, so the scores are the same at every size.

``base_score`` is a plain unigram score from exact counts. Words that make up a
millionth of the corpus or more are at most a million, and go to every worker;
all others meet their counts in a shuffle by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.llm.components import saved
from adpath.llm.hash_counts import add_up, hash_counts, packed, part_of, unpacked
from adpath.llm.words import find_words, mix, text_bytes, text_slices

#: Stands after the last word of every text, and before the first.
END = np.uint64(0xE4D)
LEVEL_STEP = 1.5
BITS, PROBES = 10, 5
HEAD_WORDS = 1_000_000
#: A token whose counts aren't all at hand. A value from 0 on is a place among the
#: hashes that its slice asked for, one below 0 a known level q as -1 - q.
_WAITING = np.dtype([("doc", "<i8"), ("word", "<i4"), ("before", "<i4"), ("pair", "<i4")])
_SUMS = np.dtype([("doc", "<i8"), ("known", "<i8"), ("score", "<f8")])
#: Distinct hashes that one range should hold.
RANGE_HASHES = 2_000_000


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts end to end, each text closed by ``END``, and where each begins."""
    words = find_words(*text_bytes(column))
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.uint64)
    keep = np.ones(len(out), bool)
    keep[first[1:] - 1] = False
    out[keep] = words.hash
    return out, first


def pairs(found: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first has the end mark before it."""
    before = np.r_[END, found[:-1]]
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + found)


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_STEP) + 1e-9).astype(np.int64)


#: Middle of the counts that share a level; level 0 is a count of none.
_MIDDLE = np.array([0.0] + [np.sqrt(np.ceil(LEVEL_STEP**q) * max(1, np.ceil(LEVEL_STEP ** (q + 1)) - 1)) for q in range(100)])


def _places(hashes: np.ndarray, level: int, probe: int, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    seed = np.uint64((0xD6E8FEB86659FD93 * (probe + 1) + 0xA0761D6478BD642F * level) % 2**64)
    return start + (((mix(hashes + seed) >> np.uint64(32)) * size) >> np.uint64(32))


def build_piece(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The part of the filter that holds these hashes, as packed bits."""
    level = levels(counts)
    bits = np.zeros(8 * max(1, -(-BITS * int(level.sum()) // 8)), bool)
    for q in range(1, int(level.max(initial=0)) + 1):
        for probe in range(PROBES):
            bits[_places(hashes[level >= q], q, probe, np.uint64(0), np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits)


class CountFilter:
    """Looks levels up in the pieces of a filter, one per range of hashes; an empty piece has no entries."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.bits = np.frombuffer(b"".join(pieces), np.uint8)
        self.size = np.array([8 * len(p) for p in pieces], np.uint64)
        self.start = np.r_[np.uint64(0), np.cumsum(self.size)[:-1]]

    def level(self, hashes: np.ndarray) -> np.ndarray:
        part = part_of(hashes, len(self.size)).astype(np.int64)
        found, asked, level = np.zeros(len(hashes), np.int64), np.flatnonzero(self.size[part]), 1
        while len(asked):
            for probe in range(PROBES):
                own = part[asked]
                place = _places(hashes[asked], level, probe, self.start[own], self.size[own])
                bit = self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)
                asked = asked[(bit & 1).astype(bool)]
            found[asked] = level
            level += 1
        return found


class HeldFilter:
    """What every worker holds of a filter: whole pieces, or a piece's answers for its most frequent hashes."""

    def __init__(self, rows: dict[int, tuple], parts: int) -> None:
        held = [rows.get(i, (b"", b"", b"")) for i in range(parts)]
        self.away = np.array([piece is None for piece, _, _ in held])
        self.pieces = CountFilter([bytes(piece or b"") for piece, _, _ in held])
        self.often = np.frombuffer(b"".join(hashes for _, hashes, _ in held), np.uint64)
        self.often_level = np.frombuffer(b"".join(level for _, _, level in held), np.uint8)
        self.nbytes = self.pieces.bits.nbytes + self.often.nbytes + self.often_level.nbytes

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """Level of each hash, -1 where only the piece itself can tell."""
        found = self.pieces.level(hashes)
        away = np.flatnonzero(self.away[part_of(hashes, len(self.away)).astype(np.int64)])
        found[away] = -1
        if len(self.often):
            place = np.minimum(np.searchsorted(self.often, hashes[away]), len(self.often) - 1)
            known = self.often[place] == hashes[away]
            found[away[known]] = self.often_level[place[known]]
        return found


def score_texts(
    documents: DataFrame, training: DataFrame, pair_weight: float = 0.1, max_filter_mb: float = 128
) -> DataFrame:
    """Scores all documents by a model of the training texts.

    Both need ``text``, documents also a unique ``doc_id``. Tokens are words with
    A-Z lower-cased, then one end mark; a null or empty text is just an end mark.
    Returns per document ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (sum of log10 of add-one unigram probabilities)
    and ``score``: log10 of the text's probability, where each token's is
    ``pair_weight`` times that of the pair plus the rest times that of the word.
    Without training texts every token is unknown.
    """
    spark = documents.sparkSession
    training = training.select("text")
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // (6 * RANGE_HASHES)))

    def words_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *[tokens(x.column("text"))[0] for x in text_slices(batch, "text")]])

    def pairs_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *[pairs(tokens(x.column("text"))[0]) for x in text_slices(batch, "text")]])

    def merge(group: pa.Table) -> pa.Table:
        hashes, counts = add_up(*unpacked(group))
        return pa.table(
            {
                "part": group.column("part").slice(0, 1),
                "hashes": pa.array([hashes.tobytes()], pa.binary()),
                "counts": pa.array([counts.astype(np.uint32).tobytes()], pa.binary()),
                "total": pa.array([int(counts.sum())]),
                "distinct": pa.array([len(hashes)]),
            }
        )

    merged = "part int, hashes binary, counts binary, total long, distinct long"
    words = saved(hash_counts(training, words_of, parts).groupBy("part").applyInArrow(merge, merged))
    sums = words.agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = sums[0] or 0, sums[1] or 0

    def to_piece(group: pa.Table, most: int) -> pa.Table:
        hashes, counts = add_up(*unpacked(group))
        piece = build_piece(hashes, counts)
        whole = len(piece) <= most
        # A hash with its answer takes nine bytes.
        often = hashes[:0] if whole else hashes[np.sort(np.argsort(-counts, kind="stable")[: most // 9])]
        level = CountFilter([piece.tobytes()]).level(often).astype(np.uint8)
        return pa.table(
            {
                "part": group.column("part").slice(0, 1),
                "piece": pa.array([piece.tobytes()], pa.binary()),
                "whole": pa.array([whole]),
                "often": pa.array([often.tobytes()], pa.binary()),
                "level": pa.array([level.tobytes()], pa.binary()),
            }
        )

    def pieces_of(rows: DataFrame, room: float) -> DataFrame:
        def piece(group: pa.Table) -> pa.Table:
            return to_piece(group, int(room / parts))

        return saved(rows.groupBy("part").applyInArrow(piece, "part int, piece binary, whole boolean, often binary, level binary"))

    def fetched(pieces: DataFrame) -> HeldFilter:
        rows = pieces.select("part", F.when(F.col("whole"), F.col("piece")), "often", "level").toLocalIterator()
        return HeldFilter({part: held for part, *held in rows}, parts)

    least = max(1, -(-total // HEAD_WORDS))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = unpacked(pa.Table.from_batches([batch]))
            yield packed(hashes[counts >= least], counts[counts >= least], 1) if (counts >= least).any() else batch.slice(0, 0)

    head = words.select("part", "hashes", "counts").mapInArrow(frequent, "part int, hashes binary, counts binary").toArrow()
    head = add_up(*unpacked(head))
    room = max_filter_mb * 1_000_000
    word_pieces = pieces_of(words.select("part", "hashes", "counts"), room / 2)
    held_words = fetched(word_pieces)
    pair_pieces = pieces_of(hash_counts(training, pairs_of, parts), room - held_words.nbytes)
    held = held_words, fetched(pair_pieces)
    model = spark.sparkContext.broadcast((*held, head))

    def chances(word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """log10 of each token's probability, from the levels of the word, the one before it and the pair."""
        word, before, pair = _MIDDLE[word], _MIDDLE[before], _MIDDLE[pair]
        share = np.minimum(1, pair / np.maximum(before, 1)) * (before > 0)
        return np.log10(pair_weight * share + (1 - pair_weight) * (word + 1) / (total + distinct + 1))

    def rows_with(count: int, **known: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([known.get(name, pa.nulls(count, kind)) for name, kind in kinds_of_column.items()], names=list(kinds_of_column))

    def by_range(hashes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Range of each run of sorted hashes that share one, and where the runs lie."""
        own = part_of(hashes, parts).astype(np.int32)
        cut = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        return own[cut], list(zip(cut, [*cut[1:], len(own)]))

    def ask(ids: np.ndarray, kinds: np.ndarray, which: np.ndarray, before: np.ndarray, word: np.ndarray, pair_hashes: np.ndarray, pair: np.ndarray, late: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The tokens of a slice that wait for levels, and the hashes they wait for."""
        number = uuid4().int >> 65
        words_asked, pairs_asked = kinds[word < 0], np.unique(pair_hashes[pair < 0])
        at = np.where(word < 0, np.cumsum(word < 0) - 1, -1 - word)
        waiting = np.zeros(len(late), _WAITING)
        waiting["doc"], waiting["word"], waiting["before"] = ids[late], at[which[late]], at[before[late]]
        waiting["pair"] = np.where(pair[late] < 0, len(words_asked) + np.searchsorted(pairs_asked, pair_hashes[late]), -1 - pair[late])
        yield rows_with(1, slice=pa.array([number]), waiting=pa.array([waiting.tobytes()], pa.binary()))
        for is_pair, hashes in enumerate((words_asked, pairs_asked)):
            if len(hashes):
                own, cuts = by_range(hashes)
                yield rows_with(
                    len(own),
                    slice=pa.array([number] * len(own)),
                    is_pair=pa.array([is_pair] * len(own), pa.int32()),
                    part=pa.array(own),
                    hashes=pa.array([hashes[a:b].tobytes() for a, b in cuts], pa.binary()),
                )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two, (head_words, head_counts) = model.value
        below = np.log10(total + distinct + 1)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, first = tokens(part.column("text"))
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                kinds, which = np.unique(found, return_inverse=True)
                before = np.r_[which[-1:], which[:-1]]
                before[first[:-1]] = which[first[1:] - 1]
                pair_hashes = pairs(found)
                word, pair = one.level(kinds), two.level(pair_hashes)
                waits = (word[which] < 0) | (word[before] < 0) | (pair < 0)
                chance = np.where(waits, 0, chances(word[which], word[before], pair))
                place = np.minimum(np.searchsorted(head_words, kinds), max(0, len(head_words) - 1))
                exact = np.where(head_words[place] == kinds, head_counts[place], 0) if len(head_words) else np.zeros(len(kinds), np.int64)
                base = (np.log10(exact + 1) - below)[which]
                rare = np.flatnonzero((exact == 0)[which])
                order = rare[np.lexsort((text[rare], found[rare]))]
                yield rows_with(
                    part.num_rows,
                    doc_id=part.column("doc_id"),
                    n_tokens=pa.array(np.diff(first)),
                    n_known=pa.array(np.add.reduceat((exact > 0)[which].astype(np.int64), first[:-1])),
                    base_score=pa.array(np.add.reduceat(base, first[:-1])),
                    score=pa.array(np.add.reduceat(chance, first[:-1])),
                )
                if not len(order) and not waits.any():
                    continue
                ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[text]
                if waits.any():
                    yield from ask(ids, kinds, which, before, word, pair_hashes, pair, np.flatnonzero(waits))
                if len(order):
                    own, cuts = by_range(found[order])
                    yield rows_with(
                        len(own),
                        part=pa.array(own),
                        hashes=pa.array([found[order][a:b].tobytes() for a, b in cuts], pa.binary()),
                        ids=pa.array([ids[order][a:b].tobytes() for a, b in cuts], pa.binary()),
                    )

    kinds_of_column = {
        "doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64(),
        "part": pa.int32(), "hashes": pa.binary(), "ids": pa.binary(), "slice": pa.int64(), "is_pair": pa.int32(), "waiting": pa.binary(),
    }
    scored = saved(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            score,
            "doc_id long, n_tokens long, n_known long, base_score double, score double, "
            "part int, hashes binary, ids binary, slice long, is_pair int, waiting binary",
        )
    )

    def rare_words(asked: pa.Table, known: pa.Table) -> pa.Table:
        hashes, counts = unpacked(known)
        found = np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in asked.column("hashes").to_pylist()]])
        ids = np.concatenate([np.empty(0, np.int64), *[np.frombuffer(x, np.int64) for x in asked.column("ids").to_pylist()]])
        place = np.minimum(np.searchsorted(hashes, found), max(0, len(hashes) - 1))
        count = np.where(hashes[place] == found, counts[place], 0) if len(hashes) else np.zeros(len(found), np.int64)
        order = np.flatnonzero(count)
        order = order[np.lexsort((ids[order], ids[order] % parts))]
        ids, score = ids[order], np.log10(count[order] + 1)
        first = np.flatnonzero(np.r_[True, np.diff(ids) != 0])[: len(ids)]
        sums = np.zeros(len(first), _SUMS)
        if len(first):
            sums["doc"], sums["known"] = ids[first], np.diff(np.r_[first, len(ids)])
            sums["score"] = np.add.reduceat(score, first)
        own = (sums["doc"] % parts).astype(np.int32)
        cut = np.flatnonzero(np.r_[True, np.diff(own) != 0])[: len(own)]
        packs = [sums[a:b].tobytes() for a, b in zip(cut, [*cut[1:], len(own)])]
        return pa.table({"part": pa.array(own[cut]), "sums": pa.array(packs, pa.binary())})

    def summed(group: pa.Table) -> pa.Table:
        sums = np.frombuffer(b"".join(group.column("sums").to_pylist()), _SUMS)
        ids, which = np.unique(sums["doc"], return_inverse=True)
        known, score = (np.bincount(which, sums[name]) for name in ("known", "score"))
        return pa.table({"doc_id": ids, "more_known": known.astype(np.int64), "more_score": score})

    # A row per range of words and of documents, not one per word or document.
    asked = scored.where("ids IS NOT NULL").select("part", "hashes", "ids")
    more = (
        asked.groupBy("part").cogroup(words.select("part", "hashes", "counts").groupBy("part"))
        .applyInArrow(rare_words, "part int, sums binary")
        .groupBy("part").applyInArrow(summed, "doc_id long, more_known long, more_score double")
    )
    result = scored.where("n_tokens IS NOT NULL").join(more, "doc_id", "left")
    if any(x.away.any() for x in held):
        late = _late_scores(scored, word_pieces, pair_pieces, chances)
        result = result.join(late, "doc_id", "left").withColumn("score", F.col("score") + F.coalesce("late_score", F.lit(0.0)))
    return result.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _late_scores(scored: DataFrame, word_pieces: DataFrame, pair_pieces: DataFrame, chances: Callable[..., np.ndarray]) -> DataFrame:
    """Per document, the summed chances of its tokens that wait for levels from the filter's pieces."""

    def answer(asked: pa.Table, piece: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in asked.column("hashes").to_pylist()]
        found = CountFilter(piece.column("piece").to_pylist()).level(np.concatenate(hashes)).astype(np.uint8) if hashes else None
        ends = np.cumsum([len(x) for x in hashes], dtype=np.int64)
        packs = [found[end - len(x) : end].tobytes() for x, end in zip(hashes, ends)]
        return asked.select(["slice", "is_pair", "part"]).append_column("levels", pa.array(packs, pa.binary()))

    def finish(waiting: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = np.frombuffer(waiting.column("waiting")[0].as_py(), _WAITING)
        # In the order in which the slice asked.
        answers = answers.sort_by([("is_pair", "ascending"), ("part", "ascending")])
        found = np.frombuffer(b"".join(answers.column("levels").to_pylist()), np.uint8).astype(np.int64)
        word, before, pair = (np.where(tokens[x] < 0, -1 - tokens[x], found[np.maximum(tokens[x], 0)]) for x in ("word", "before", "pair"))
        ids, which = np.unique(tokens["doc"], return_inverse=True)
        return pa.table({"doc_id": ids, "late_score": np.bincount(which, chances(word, before, pair))})

    pieces = word_pieces.withColumn("is_pair", F.lit(0)).union(pair_pieces.withColumn("is_pair", F.lit(1))).where("NOT whole")
    asked = scored.where("is_pair IS NOT NULL").select("slice", "is_pair", "part", "hashes")
    answers = (
        asked.groupBy("is_pair", "part").cogroup(pieces.select("is_pair", "part", "piece").groupBy("is_pair", "part"))
        .applyInArrow(answer, "slice long, is_pair int, part int, levels binary")
    )
    waiting = scored.where("waiting IS NOT NULL").select("slice", "waiting")
    return waiting.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(finish, "doc_id long, late_score double")
