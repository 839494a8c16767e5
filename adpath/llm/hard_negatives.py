"""Finds hard negatives: vectors of another label that score close below an anchor's positives.

Scores are inner products of vectors of whole numbers. Rows are dealt into blocks of
bounded size, and each block becomes a cover tree. One more component gives all
rows of a tree equal length, so the angle to a node's centre and the node's
covering angle bound the score of every row below the node. A search descends
level by level, skips nodes whose bounds lie outside its window of scores, and
visits the leaves left from the most promising on until none can change the
result. Scores in leaves are exact, and so is the result.

Anchors are sent to the trees in blocks of bounded size; each tree answers with the best
few rows, and Spark merges the answers of all trees.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpath.llm.components import saved, shared_folder, written

#: Rows that a tree holds, on average.
TREE_ROWS = 4096
#: Rows that a leaf holds, on average.
LEAF_ROWS = 32
#: Anchors that are searched for at once, on average.
ANCHORS_AT_ONCE = 10_000
#: How much nearer the centres of each level stand than those of the level above.
NARROWING = 1.25
#: Share of the largest possible score by which rounding may shift a bound.
SLACK = 1e-6


@dataclass
class Level:
    centre: np.ndarray
    parent: np.ndarray
    angle: np.ndarray


@dataclass
class CoverTree:
    """Rows in the order of their leaves; ``first[i]:first[i+1]`` are those of leaf i, a node of the last level."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    length: float
    first: np.ndarray
    levels: list[Level]


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def build_tree(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> CoverTree:
    """A cover tree whose centres are chosen farthest first, so each level keeps the centres of the one above."""
    order = np.argsort(ids, kind="stable")
    ids, labels, rows = ids[order], labels[order], rows[order].astype(np.float64)
    squares = (rows**2).sum(axis=1)
    length = max(1.0, float(squares.max()) ** 0.5)
    unit = np.column_stack([rows, np.sqrt(np.maximum(length**2 - squares, 0))]) / length
    centres, reach = [0], [np.pi]
    nearest, cosine = np.zeros(len(rows), np.int64), unit @ unit[0]
    while len(centres) < -(-len(rows) // LEAF_ROWS):
        far = int(cosine.argmin())
        if cosine[far] > 1 - 1e-12:
            break
        reach.append(float(_angle(cosine[far])))
        new = unit @ unit[far]
        closer = new > cosine
        nearest[closer], cosine[closer] = len(centres), new[closer]
        centres.append(far)
    centres, reach = np.array(centres), np.array(reach)
    sizes, limit = [1], reach[1] / NARROWING if len(reach) > 1 else 0
    while sizes[-1] < len(centres):
        sizes.append(max(sizes[-1] + 1, int((reach > limit).sum())) if limit > 1e-3 else len(centres))
        limit /= NARROWING
    levels, above = [], nearest
    for size, upper in zip(reversed(sizes), [*reversed(sizes[:-1]), 1]):
        spread = _angle(np.einsum("ij,ij->i", unit, unit[centres[above]]))
        angle = np.zeros(size)
        np.maximum.at(angle, above, spread)
        parent = np.argmax(unit[centres[:size]] @ unit[centres[:upper]].T, axis=1)
        parent[:upper] = np.arange(upper)
        levels.append(Level(rows[centres[:size]], parent, angle))
        above = parent[above]
    order = np.argsort(nearest, kind="stable")
    first = np.searchsorted(nearest[order], np.arange(len(centres) + 1))
    return CoverTree(ids[order], labels[order], rows[order], length, first, levels[::-1])


@dataclass
class Searches:
    """One row per search: best rows within ``low..high`` whose label equals the search's own, or differs."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def _open_leaves(tree: CoverTree, wanted: Searches, rows: np.ndarray) -> np.ndarray:
    """Upper bound of every leaf for every search, minus infinity where a node's bounds miss the window."""
    most = np.maximum(np.linalg.norm(rows, axis=1) * tree.length, 1e-9)[:, None]
    upper = np.full((len(rows), 1), np.inf)
    for level in tree.levels:
        angle = _angle(rows @ level.centre.T / most)
        highest = most * (np.cos(np.maximum(angle - level.angle, 0)) + SLACK)
        lowest = most * (np.cos(np.minimum(angle + level.angle, np.pi)) - SLACK)
        closed = (upper[:, level.parent] == -np.inf) | (highest < wanted.low[:, None]) | (lowest > wanted.high[:, None])
        upper = np.where(closed, -np.inf, highest)
    return upper


def search(tree: CoverTree, wanted: Searches, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search number, id and score of up to ``most`` rows of a tree per search; equal scores go by id."""
    width = min(tree.rows.shape[1], wanted.rows.shape[1])
    rows = np.zeros((len(wanted.rows), tree.rows.shape[1]))
    rows[:, :width] = wanted.rows[:, :width]
    upper = _open_leaves(tree, wanted, rows)
    order = np.argsort(-upper, axis=1, kind="stable")
    bound = np.take_along_axis(upper, order, axis=1)
    least = wanted.low.astype(np.float64)
    who, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    begin, step = 0, 4
    while begin < order.shape[1]:
        asked, turn = np.nonzero((bound[:, begin : begin + step] > -np.inf) & (bound[:, begin : begin + step] >= least[:, None]))
        if not len(asked):
            break
        leaf = order[asked, begin + turn]
        by_leaf = np.argsort(leaf, kind="stable")
        asked, leaf = asked[by_leaf], leaf[by_leaf]
        cuts = np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1], True])
        found = [(who, ids, scores)]
        for lo, hi in zip(cuts, cuts[1:]):
            own, part = asked[lo:hi], slice(tree.first[leaf[lo]], tree.first[leaf[lo] + 1])
            score = rows[own] @ tree.rows[part].T
            good = (score >= least[own, None]) & (score <= wanted.high[own, None])
            good &= (tree.labels[part] == wanted.labels[own, None]) == wanted.same_label
            good &= tree.ids[part] != wanted.ids[own, None]
            i, j = np.nonzero(good)
            found.append((own[i], tree.ids[part][j], score[i, j]))
        who, ids, scores = (np.concatenate(x) for x in zip(*found))
        best = np.lexsort((ids, -scores, who))
        who, ids, scores = who[best], ids[best], scores[best]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        last = place == most - 1
        least[who[last]] = scores[last]
        who, ids, scores = (x[place < most] for x in (who, ids, scores))
        begin, step = begin + step, 2 * step
    return who, ids, scores


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = column.to_pylist()
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _planted(table: pa.Table) -> pa.Table:
    tree = build_tree(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("vector")))
    # Most vectors fit into small whole numbers, which makes the stored tree small.
    small = np.abs(tree.rows).max(initial=0) < 1 << 15
    tree.rows = tree.rows.astype(np.int16) if small else tree.rows
    return pa.table({"tree": pa.array([pickle.dumps(tree)], pa.binary())})


def _searcher(wanted: Searches, most: int):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("tree"):
                tree = pickle.loads(packed.as_buffer())
                tree.rows = tree.rows.astype(np.float64)
                who, ids, scores = search(tree, wanted, most)
                yield pa.record_batch([who, ids, scores.astype(np.int64)], names=["search", "vec_id", "score"])

    return visit


def _best(trees: DataFrame, wanted: Searches, most: int) -> DataFrame:
    """The best rows of all trees per search: ``search, vec_id, score, rank``."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    found = trees.mapInArrow(_searcher(wanted, most), "search long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` says
    which rows are anchors. Components are multiplied by ``scale`` and rounded
    down. An anchor's positives are the ``positives`` best other rows of its label; for each, the
    ``negatives`` best rows of another label count whose score is between
    ``min_percent`` and ``max_percent`` of the positive's. Equal scores go by the smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id or label and rows whose vector is null or has a component that is null or not
    finite take no part. Shorter vectors are filled up with zeros. Rows
    with one id are never each other's partners; otherwise each counts. Scores are
    exact up to 2**53.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
    )
    counted = rows.agg(F.count("*").alias("all"), F.count_if("is_anchor").alias("anchors")).first()
    blocks = -(-counted["all"] // TREE_ROWS) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)))
    trees = saved(dealt.repartition(blocks, "block").groupBy("block").applyInArrow(_planted, "tree binary"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder = f"{shared_folder(vectors.sparkSession)}/negatives-{uuid4().hex}"
    turns = -(-counted["anchors"] // ANCHORS_AT_ONCE)
    for turn in range(turns):
        anchors = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn)).toArrow()
        if anchors.num_rows:
            found = _negatives_of(trees, anchors, positives, negatives, min_percent, max_percent)
            found.write.mode("append").parquet(folder)
    if not turns:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.sparkSession.read.schema(schema).parquet(folder)


def _negatives_of(trees: DataFrame, anchors: pa.Table, positives: int, negatives: int, min_percent: int, max_percent: int) -> DataFrame:
    """Both searches for one block of anchors: positives first, then negatives within each positive's window."""
    ids, labels, rows = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))
    everywhere = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
    near = _best(trees, Searches(ids, labels, rows, *everywhere, True), positives).orderBy("search", "rank").toArrow()
    who, positive, score = (near.column(x).to_numpy() for x in ("search", "vec_id", "score"))
    low, high = -(-min_percent * score // 100), max_percent * score // 100
    found = _best(trees, Searches(ids[who], labels[who], rows[who], low, high, False), negatives)
    pairs = pa.table({"search": np.arange(len(who)), "anchor_id": ids[who], "positive_id": positive, "positive_score": score})
    known = trees.sparkSession.createDataFrame(pairs)
    return found.join(F.broadcast(known), "search").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
