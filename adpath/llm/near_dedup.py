"""Near-duplicate documents by MinHash signatures in an LSH forest.

A document is the set of its runs of ``shingle_words`` words (A-Z lower-cased;
one run of all words where there are fewer). Documents whose sets reach the
asked Jaccard similarity are linked, and a group is everything that links
connect.

1. Each document gets a MinHash signature. Documents with equal sets are
   folded into the one with the smallest id, so exact copies cost one row.
2. The forest keeps the documents in several sorted orders, one per slice of
   the signature. In each order, documents with a long common prefix lie side
   by side. Spark range-sorts the orders, and tasks walk their stretch.
3. Runs of rows that share the shortest allowed prefix are candidates. A run of
   up to ``leaf_rows`` is compared by signature alone. A longer one has all its
   rows compared with its most typical row and is then cut by the next prefix
   value, which finds most links of dense regions at little cost.
4. Candidates that the signatures don't rule out are confirmed on the full sets
   of the texts. Only confirmed links count.
5. Documents of longer runs, and of runs at the border of a stretch, may have
   links that step 3 can't see, such as those between a few of many texts with
   one template. They are joined on the rarest shingles of their sets: sets that
   are similar enough share one of these. Pairs that are in one group already
   are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.llm.components import connected_components, saved, written
from adpath.llm.words import find_words, fixed_rows, hash_spans, mix, run_hashes, text_bytes, text_slices

TREES = 16
PREFIX = 3
DEPTH = 4
SKETCH = 64
PARTNERS_PER_TASK = 500
#: Shingle counts are kept per bucket. Any order of the shingles gives the same links; a good one gives few candidates.
COUNT_BUCKETS = 1 << 20
#: Documents of one rare shingle that a task compares with all others of it.
SHINGLE_ROWS = 50_000
PAIRS_AT_ONCE = 1_000_000
#: Rows of a sorted order that a task holds at once.
WALKED_ROWS = 50_000


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in small pieces. Memory it leaves behind goes back to the system, as workers outlive their tasks."""
    yield from text_slices(batch, "text")
    pa.default_memory_pool().release_unused()


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    runs, at = run_hashes(words, n)
    text = words.text
    short = np.flatnonzero((words.count > 0) & (words.count < n))
    whole = np.array([hash_run(words.hash[words.first[i] : words.first[i + 1]]) for i in short], np.uint64)
    owner = np.r_[text[at] if len(at) else np.empty(0, np.int64), short]
    hashes = np.r_[runs, whole]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    if len(owner):
        new = np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])]
        owner, hashes = owner[new], hashes[new]
    return hashes, np.searchsorted(owner, np.arange(len(column) + 1))


def hash_run(hashes: np.ndarray) -> np.uint64:
    """One hash of a whole word sequence; sequences of other lengths hash apart."""
    raw = hashes.view(np.uint8)
    return hash_spans(raw, np.array([0]), np.array([len(raw)]))[0]


def _signatures(n: int):
    count = TREES * DEPTH + SKETCH
    draw = np.random.Generator(np.random.PCG64(4)).integers(1, 1 << 63, (2, count), dtype=np.uint64)
    factors, shifts = draw[0] | np.uint64(1), draw[1]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                hashes, first = shingle_sets(part.column("text"), n)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                low = np.zeros((part.num_rows, count), np.uint32)
                sums = np.zeros((part.num_rows, 2), np.uint64)
                if len(full):
                    for k in range(count):
                        least = np.minimum.reduceat(hashes * factors[k] + shifts[k], first[full])
                        low[full, k] = (mix(least) >> np.uint64(32)).astype(np.uint32)
                    for k in range(2):
                        sums[full, k] = np.add.reduceat(mix(hashes + shifts[k]), first[full])
                keys = low[:, : TREES * DEPTH].astype(">u4")
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(sums.view(np.int64)[:, 0]),
                        pa.array(sums.view(np.int64)[:, 1]),
                        pa.array([row.tobytes() for row in keys], pa.binary()),
                        pa.array([row.tobytes() for row in low[:, TREES * DEPTH :].astype(np.uint8)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"],
                )

    return sign


def _walk(floor: float, sure: float, leaf_rows: int):
    """Candidate pairs within a stretch of the sorted orders; ``partly`` marks documents whose run isn't searched in full.

    Such a document is marked in its pair with the run's typical row, or in one with itself.
    Rows that are surely like one typical row aren't compared with each other again, so a
    large group of near copies gives about one pair a row. Should such a link fail on the full sets,
    the join on rare shingles still finds the others.
    """

    def agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a == b).mean(axis=-1)

    def pairs_of(ids: np.ndarray, sketch: np.ndarray, keys: np.ndarray, tree: np.ndarray):
        columns = np.hstack([keys, sketch])
        head = np.r_[True, (tree[1:] != tree[:-1]) | (keys[1:, : 4 * PREFIX] != keys[:-1, : 4 * PREFIX]).any(axis=1)]
        starts = np.flatnonzero(head)
        ends = np.r_[starts[1:], len(ids)]
        todo = [(lo, hi, 4 * PREFIX, True) for lo, hi in zip(starts, ends) if hi - lo > leaf_rows]
        order = np.arange(len(ids))
        run = np.cumsum(head)
        for k in {0, len(starts) - 1}:
            if ends[k] - starts[k] <= leaf_rows:  # may go on beyond the border
                yield order[starts[k] : ends[k]].copy(), order[starts[k] : ends[k]].copy(), True
        group = np.full(len(ids), -1)

        def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (group[a] >= 0) & (group[a] == group[b])

        while todo:
            lo, hi, depth, whole = todo.pop()
            rows = order[lo:hi]
            own = sketch[rows]
            typical = np.array([np.bincount(own[:, k], minlength=256).argmax() for k in range(own.shape[1])], np.uint8)
            hub = int(agree(own, typical).argmax())
            alike = agree(own, own[hub])
            near, center = alike >= floor, np.full(len(rows), rows[hub])
            if whole:
                yield rows, np.where(near, center, rows), True
            else:
                near &= (rows != center) & ~joined(rows, center)
                yield rows[near], center[near], False
            if group[rows[hub]] < 0:
                group[rows[hub]] = rows[hub]
            group[rows[(alike >= sure) & (group[rows] < 0)]] = group[rows[hub]]
            while depth < columns.shape[1] and (columns[rows, depth] == columns[rows[0], depth]).all():
                depth += 1
            if depth == columns.shape[1]:
                run[lo:hi] = -1 - np.arange(lo, hi)  # equal in every value, so the link to the typical row says it all
                continue
            rows = rows[np.argsort(columns[rows, depth], kind="stable")]
            order[lo:hi] = rows
            cut = lo + np.flatnonzero(np.r_[True, np.diff(columns[rows, depth].astype(np.int16)) != 0])
            for a, b in zip(cut, [*cut[1:], hi]):
                run[a:b] = len(ids) + 1 + a + depth * (len(ids) + 1)
                if b - a > leaf_rows:
                    todo.append((a, b, depth + 1, False))
        for step in range(1, leaf_rows):
            near = np.flatnonzero(run[step:] == run[:-step])
            if not len(near):
                break
            a, b = order[near], order[near + step]
            new = ~joined(a, b)
            a, b = a[new], b[new]
            near = agree(sketch[a], sketch[b]) >= floor
            yield a[near], b[near], False

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(parts).combine_chunks()
            ids = rows.column("doc_id").to_numpy()
            tree = rows.column("tree").to_numpy()
            keys = fixed_rows(rows.column("key"))
            sketch = fixed_rows(rows.column("sketch"))
            for a, b, partly in pairs_of(ids, sketch, keys, tree):
                keep = (ids[a] != ids[b]) | (a == b)
                if keep.any():
                    yield pa.record_batch([ids[a][keep], ids[b][keep], np.full(int(keep.sum()), partly)], names=["a", "b", "partly"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(x.num_rows for x in held) >= WALKED_ROWS:
                # Carry the last run of equal prefixes over, so that runs aren't cut between batches.
                table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                last = (table.column("tree")[-1].as_py(), table.column("key")[-1].as_py()[: 4 * PREFIX])
                cut = table.num_rows
                while cut and (table.column("tree")[cut - 1].as_py(), table.column("key")[cut - 1].as_py()[: 4 * PREFIX]) == last:
                    cut -= 1
                if cut < table.num_rows // 2:
                    cut = table.num_rows
                yield from flush([table.slice(0, cut)])
                held = [table.slice(cut)] if cut < table.num_rows else []
        if held:
            yield from flush(held)

    return walk


def _confirm(n: int, percent: int):
    """Compares each hub text with the partners sorted behind it."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            for part in _slices(batch):
                hashes, first = shingle_sets(part.column("text"), n)
                ids, hubs = part.column("doc_id").to_numpy(), part.column("hub").to_numpy()
                is_hub = part.column("is_partner").to_numpy() == 0
                good = []
                for i in range(part.num_rows):
                    own = hashes[first[i] : first[i + 1]]
                    if is_hub[i]:
                        hub, hub_set = hubs[i], own
                        continue
                    assert hub == hubs[i], "partners follow their hub"
                    place = np.minimum(np.searchsorted(hub_set, own), len(hub_set) - 1)
                    common = int((hub_set[place] == own).sum())
                    if 100 * common >= percent * (len(own) + len(hub_set) - common):
                        good.append(i)
                if good:
                    yield pa.record_batch([hubs[good], ids[good]], names=["a", "b"])

    return confirm


def _count_shingles(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for part in _slices(batch):
                hashes, _ = shingle_sets(part.column("text"), n)
                counts += np.bincount((hashes & np.uint64(COUNT_BUCKETS - 1)).astype(np.int64), minlength=COUNT_BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.record_batch([found, counts[found]], names=["bucket", "n"])

    return count


def _rarest(n: int, percent: int, counts: np.ndarray):
    """The rarest shingles of each text, so many that every text similar enough shares one."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                hashes, first = shingle_sets(part.column("text"), n)
                size = np.diff(first)
                owner = np.repeat(np.arange(part.num_rows), size)
                count = counts[(hashes & np.uint64(COUNT_BUCKETS - 1)).astype(np.int64)]
                order = np.lexsort((hashes, count, owner))
                before, own = np.arange(len(hashes)) - first[owner], size[owner]
                keep = np.flatnonzero(before <= own + (-percent * own // 100))
                # With the first common shingle here, no more than the rest can be common: that bounds the other set's size.
                most = ((100 + percent) * (own - before) - percent * own) // percent
                rows = part.select(["doc_id", "component", "sketch"]).take(pa.array(owner[keep]))
                yield pa.record_batch(
                    [*rows.columns, hashes[order][keep].view(np.int64), own[keep], most[keep], 1 + count[order][keep] // SHINGLE_ROWS],
                    names=["doc_id", "component", "sketch", "shingle", "size", "most", "shares"],
                )

    return pick


def _meet(floor: float, percent: int):
    """Candidate pairs among documents sorted by shingle and size, without pairs of one component."""

    def pairs_of(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, group, size, most, mine, shingle, share = (
            rows.column(x).to_numpy() for x in ("doc_id", "component", "size", "most", "mine", "shingle", "share")
        )
        starts = np.flatnonzero(np.r_[True, (shingle[1:] != shingle[:-1]) | (share[1:] != share[:-1])])
        ends = np.r_[starts[1:], len(ids)]
        mixed = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
        if not mixed.any():
            return
        sketch = fixed_rows(rows.column("sketch"))
        one, low, high = [], [], []
        for lo, hi in zip(starts[mixed], ends[mixed]):
            # Each pair of two components has a side outside the largest.
            values, counts = np.unique(group[lo:hi], return_counts=True)
            outside = lo + np.flatnonzero((group[lo:hi] != values[counts.argmax()]) & mine[lo:hi])
            one.append(outside)
            low.append(lo + np.searchsorted(size[lo:hi], -(-percent * size[outside] // 100)))
            high.append(lo + np.searchsorted(size[lo:hi], most[outside], "right"))
        one, low, high = np.concatenate(one), np.concatenate(low), np.concatenate(high)
        some = high > low
        one, low, high = one[some], low[some], high[some]
        turn = np.cumsum(high - low) // PAIRS_AT_ONCE
        for cut in np.split(np.arange(len(one)), np.flatnonzero(np.diff(turn)) + 1):
            number = high[cut] - low[cut]
            a = np.repeat(one[cut], number)
            b = np.arange(number.sum()) + np.repeat(low[cut] - np.cumsum(number) + number, number)
            good = (most[b] >= size[a]) & (group[a] != group[b])
            a, b = a[good], b[good]
            alike = np.concatenate([np.empty(0), *[(sketch[a[i : i + 100_000]] == sketch[b[i : i + 100_000]]).mean(axis=1) for i in range(0, len(a), 100_000)]])
            a, b = ids[a[alike >= floor]], ids[b[alike >= floor]]
            if len(a):
                yield pa.record_batch([np.minimum(a, b), np.maximum(a, b)], names=["a", "b"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Up to the batch's last shingle all rows are there.
            new = np.flatnonzero(np.diff(batch.column("shingle").to_numpy()))
            cut = int(new[-1]) + 1 if len(new) else 0
            if cut:
                yield from pairs_of(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from pairs_of(pa.Table.from_batches(held))

    return meet


def _pairs_by_rarest(texts: DataFrame, shingle_words: int, percent: int, floor: float) -> DataFrame:
    """Pairs of different components whose sets may be similar enough; none that is gets lost but by its sketch."""
    counted = texts.select("text").mapInArrow(_count_shingles(shingle_words), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    rows = texts.mapInArrow(
        _rarest(shingle_words, percent, counts),
        "doc_id long, component long, sketch binary, shingle long, size long, most long, shares long",
    )
    return (
        rows.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
        .withColumn("mine", F.pmod(F.xxhash64("doc_id"), "shares") == F.col("share"))
        .drop("shares")
        .repartition("shingle", "share")
        .sortWithinPartitions("shingle", "share", "size")
        .mapInArrow(_meet(floor, percent), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, leaf_rows: int = 24
) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Needs columns ``doc_id`` (whole number) and ``text``. Returns ``doc_id,
    n_shingles, component_id, kept``: the size of the document's set, the
    smallest id of its group, and whether the document is that one. A null,
    empty or blank text has no shingles and is alone; equal texts are always one
    group. Rows without an id are left out. Repeated ids count as one document
    with several texts.
    """
    found = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    signed = saved(
        found.mapInArrow(
            _signatures(shingle_words),
            "doc_id long, n_shingles long, set_a long, set_b long, keys binary, sketch binary",
        )
    )
    same = signed.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")
    )
    distinct = saved(same)
    orders = distinct.select(
        F.col("first_id").alias("doc_id"), "sketch", "keys", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    ).select("doc_id", "tree", F.expr(f"substring(keys, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("key"), "sketch")
    error = (percent / 100 * (1 - percent / 100) / SKETCH) ** 0.5
    floor, sure = percent / 100 - 4 * error, percent / 100 + 2 * error
    pairs = (
        orders.repartitionByRange("tree", "key", "doc_id")
        .sortWithinPartitions("tree", "key", "doc_id")
        .mapInArrow(_walk(floor, sure, leaf_rows), "a long, b long, partly boolean")
    )
    pairs = saved(pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("partly").alias("partly")))
    groups = connected_components(_confirmed(pairs.where("a <> b").select("a", "b"), found, shingle_words, percent))
    partly = pairs.where("partly").select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(
        partly.join(distinct.select(F.col("first_id").alias("doc_id"), "sketch"), "doc_id")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .join(found, "doc_id")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), "sketch", "text")
    )
    more = saved(_confirmed(saved(_pairs_by_rarest(texts, shingle_words, percent, floor)), found, shingle_words, percent))
    if not more.isEmpty():
        groups = connected_components(more.union(groups.select("id", "component")))
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(distinct.select("n_shingles", "set_a", "set_b", "first_id"), ["n_shingles", "set_a", "set_b"], "left")
        .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
        .groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _confirmed(pairs: DataFrame, found: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs that hold on full sets. Each text is sent once to each hub it is compared with."""
    degree = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    sized = pairs.join(degree.select(F.col("id").alias("a"), F.col("n").alias("na")), "a")
    sized = sized.join(degree.select(F.col("id").alias("b"), F.col("n").alias("nb")), "b")
    hub_first = F.col("na") >= F.col("nb")
    sized = sized.select(
        F.when(hub_first, F.col("a")).otherwise(F.col("b")).alias("hub"),
        F.when(hub_first, F.col("b")).otherwise(F.col("a")).alias("doc_id"),
        F.ceil(F.greatest("na", "nb") / PARTNERS_PER_TASK).alias("parts"),
    ).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    sent = sized.select("doc_id", "hub", "part", F.lit(1).alias("is_partner")).union(
        sized.select(F.col("hub").alias("doc_id"), "hub", "part", F.lit(0)).distinct()
    )
    return (
        sent.join(found, "doc_id")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", "part", "is_partner")
        .select("doc_id", "hub", "is_partner", "text")
        .mapInArrow(_confirm(shingle_words, percent), "a long, b long")
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Documents that are the first of their near-duplicate group, with all their columns.

    Rows without an id stay, as they can't be compared.
    """
    extra = near_duplicate_groups(documents, **options).where("NOT kept").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
