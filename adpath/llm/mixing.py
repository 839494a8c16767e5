"""Mixes the sources of a corpus to target weights, in shards of even composition.

1. Targets: sources share the wanted number of words by weight. None may be
   repeated more than ``max_repeats`` times; what a small source can't give goes
   to the others by weight.
2. Each source is one stream of words, its documents in an order permuted by
   hash. The mix takes the stream from its start, over and over, until the
   target is met to the word, so only the last document of a source is cut.
3. The stream is dealt in blocks. A splitting tree halves the output shards
   again and again; at each node a multivariate hypergeometric draw says how
   many blocks of each source go left and right. So every shard's composition
   is that of a random draw, and the quotas of all shards add up exactly.
4. A shard gets the blocks of its quota from a permuted order that gives each
   block to one shard only, and its documents carry a random place within it.

Nodes draw from their own seed, so every task can find the shard of a block by
itself, and reruns agree.
"""

from __future__ import annotations

from functools import lru_cache
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpath.llm.components import set_aside

#: Stretches of each source whose words are summed up side by side.
STRETCHES = 4096
MAX_BLOCKS = 1 << 20


def share_out(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Words to take from each source: ``total`` by weight, at most ``max_repeats`` times its size."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        shares = {i: total * weights[i] / weight for i in open_}
        full = {i for i in open_ if shares[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i] if full else shares[i])
            total -= targets[i] if full else 0
        open_ = open_ - full if full else set()
    return targets


@lru_cache(maxsize=1 << 14)
def _left_quotas(quotas: tuple[int, ...], lo: int, hi: int, seed: int) -> tuple[int, ...]:
    """How many of the sources' draws the left half of the shards lo..hi gets."""
    total, rng = sum(quotas), np.random.Generator(np.random.PCG64([seed, lo, hi]))
    wanted = total * ((lo + hi) // 2 - lo) // (hi - lo)
    left = []
    for quota in quotas:
        rest = total - quota
        left.append(int(rng.hypergeometric(quota, rest, wanted)) if wanted else 0)
        total, wanted = rest, wanted - left[-1]
    return tuple(left)


def find_shard(quotas: tuple[int, ...], shards: int, seed: int, source: int, draw: int) -> int:
    """Walks down the splitting tree to the shard that gets a source's draw of this number."""
    lo, hi = 0, shards
    while hi - lo > 1:
        left, middle = _left_quotas(quotas, lo, hi, seed), (lo + hi) // 2
        if draw < left[source]:
            quotas, hi = left, middle
        else:
            draw -= left[source]
            quotas, lo = tuple(q - n for q, n in zip(quotas, left)), middle
    return lo


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    amount: float = 1.5,
    max_repeats: int = 2,
    shard_words: int = 10_000_000,
    seed: int = 8,
) -> DataFrame:
    """Decides how many words of each document the mix takes, and in which shards.

    Needs ``doc_id``, ``source`` and ``text``. Sources sorted by code point, null
    last as a source of its own, have the ``weights`` in turn, repeating. The mix
    has ``amount`` times the words of the corpus, or fewer if all sources reach
    ``max_repeats``. All columns stay; added are ``size`` (words; null text: 0),
    ``source_size``, ``target`` (words wanted of the source) and ``draws``, an
    array of ``(copy, words, shard, place)``. ``words`` falls short of ``size``
    only where the source's target ends. Documents without words have no draws.
    Rows with null or repeated ids are documents of their own.

    One row per source comes to the driver.
    """
    documents, own = set_aside(documents, "doc_id", "source", "text")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = documents.select(
        *documents.columns, size.alias("size"),
        F.struct(order.alias("hash"), "doc_id").alias("_order"), F.pmod(F.shiftright(order, 40), F.lit(STRETCHES)).alias("_stretch"),
    )
    totals = {row["source"]: row["words"] for row in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    sources = sorted((s for s in totals if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in totals)
    sizes = [totals[s] for s in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], amount * sum(sizes), max_repeats)
    words = [round(t) for t in targets]
    block = [max(1, -(-n // MAX_BLOCKS), min(1000, n // 64)) for n in words]
    quotas = tuple(-(-n // b) for n, b in zip(words, block))
    shards = max(1, -(-sum(words) // shard_words))
    steps = [next(a for a in range(int(0.618 * q) + 1, 2 * q + 2) if gcd(a, q) == 1) if q else 1 for q in quotas]

    @F.pandas_udf("int")
    def shard(source: pd.Series, draw: pd.Series) -> pd.Series:
        return pd.Series([find_shard(quotas, shards, seed, s, d) for s, d in zip(source, draw)], dtype="int32")

    known = documents.sparkSession.createDataFrame(
        list(zip(sources, range(len(sources)), sizes, targets, words, block, quotas, steps)),
        "_name string, _number int, source_size long, target double, _wanted long, _block long, _quota long, _step long",
    )
    sized = sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_name")))
    before = Window.partitionBy("_number").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = sized.groupBy("_number", "_stretch").agg(F.sum("size").alias("_words"))
    stretches = stretches.select("_number", "_stretch", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_number", "_stretch").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(stretches, ["_number", "_stretch"])
        .withColumn("_start", F.col("_start") + F.col("_before"))
    )
    for copy in range(max_repeats):
        at = F.col("_start") + copy * F.col("source_size")
        taken = F.least("size", F.col("_wanted") - at)
        draw = F.pmod(F.floor(at / F.col("_block")) * F.col("_step"), F.greatest("_quota", F.lit(1)))
        placed = placed.withColumn(f"_words{copy}", taken).withColumn(f"_shard{copy}", shard("_number", draw))
    draws = [
        F.struct(
            F.lit(copy).alias("copy"), F.col(f"_words{copy}").alias("words"), F.col(f"_shard{copy}").alias("shard"),
            F.xxhash64(F.lit(seed), F.lit(copy), F.col("_order.hash")).alias("place"),
        )
        for copy in range(max_repeats)
    ]
    return placed.select(
        *[F.col(own[name]).alias(name) for name in own if name not in ("size", "source_size", "target", "draws")],
        "size", "source_size", "target",
        F.filter(F.array(*draws), lambda draw: draw["words"] > 0).alias("draws"),
    )


def draw_mix(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: a row per document and draw, with ``copy``, ``shard`` and ``place``.

    Sort each shard by ``place`` when writing it. A document that its source's
    target cuts short keeps its first words, one space apart.
    """
    documents, own = set_aside(documents, "doc_id", "source", "text")
    drawn = mix_sources(documents, **options).select("*", F.explode("draws").alias("_draw"))
    cut = F.array_join(F.slice(F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), r"[ \t-\r]+"), 1, F.col("_draw.words").cast("int")), " ")
    text = F.when(F.col("_draw.words") < F.col("size"), cut).otherwise(F.col("text"))
    columns = [name for name in own if name not in ("copy", "shard", "place")]
    return drawn.select(*[(text if name == "text" else F.col(own[name])).alias(name) for name in columns], "_draw.copy", "_draw.shard", "_draw.place")
