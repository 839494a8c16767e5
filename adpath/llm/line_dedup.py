"""Removes lines that many documents share, such as menus, notices and license texts.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
Each document's distinct keys are exploded and hashed to 128 bits, documents
are counted per hash, and hashes over the threshold go back to the positions
where they stand. Only hashes and positions are shuffled for that; each text
moves once, to be reassembled from the lines that stay.

A line that a third of all documents share would bring all its positions into
one task. Positions of such lines are dealt to pieces, about as many as the
line has ``PIECES``-ths of all occurrences, and the hash goes to each of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adpath.llm.components import saved, set_aside

WHITE_SPACE = " \t\n\x0b\f\r"
#: At most this many lines are dealt to more than one piece, whatever the corpus.
PIECES = 1024
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(key) == F.char_length(key)
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, _UPPER, _LOWER))


def _hash(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _without_lines(min_left_percent: int):
    def keep(text: str, dropped) -> str:
        if dropped is None or not len(dropped):
            return text
        gone = set(dropped.tolist())
        left = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        return left if 100 * len(left) >= min_left_percent * len(text) else text

    @F.pandas_udf(StringType())
    def cut(text: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([keep(t, d) for t, d in zip(text, dropped)], dtype=object)

    return cut


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, min_key_chars: int = 1, min_left_percent: int = 0
) -> DataFrame:
    """Drops every line whose key stands in ``min_documents`` documents or more.

    Needs ``doc_id`` and ``text``; all columns stay, ``text`` is shortened, and
    ``n_lines`` (before) and ``n_dropped`` are added, replacing columns of these
    names. Keys shorter than ``min_key_chars`` never go, so with the default
    empty lines stay. A null or empty text counts as one empty line and becomes
    an empty text. Every row counts as a document of its own, also with a null
    or repeated ``doc_id``.

    A document that would keep less than ``min_left_percent`` of its characters
    stays whole. All lines of a text with many copies are common, so a search
    for near duplicates that follows needs this to find the text at all.
    """
    documents, own = set_aside(documents, "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.split(text, "\n", -1).alias("lines"))
    common = saved(
        rows.select(F.explode(F.array_distinct(F.transform("lines", line_key))).alias("key"))
        .where(F.char_length("key") >= min_key_chars)
        .groupBy(_hash(F.col("key")).alias("hash"))
        .count()
        .where(F.col("count") >= min_documents)
    )
    total = common.agg(F.sum("count")).first()[0] or 1
    common = common.select("hash", F.ceil(F.col("count") * PIECES / total).cast("int").alias("pieces"))
    frequent = F.broadcast(common.where("pieces > 1"))
    piece = F.pmod(F.xxhash64("doc_id", "text_hash", "position"), F.coalesce("pieces", F.lit(1))).cast("int")
    places = (
        rows.select("doc_id", "text_hash", F.posexplode("lines").alias("position", "line"))
        .select("doc_id", "text_hash", "position", _hash(line_key(F.col("line"))).alias("hash"))
        .join(frequent, "hash", "left")
        .withColumn("piece", piece)
        .join(common.select("hash", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")), ["hash", "piece"])
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
        .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"), "dropped")
    )
    matched = documents.withColumn("text", text).join(
        places,
        F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.xxhash64("text") == F.col("dropped_hash")),
        "left",
    )
    length = F.char_length("text")
    cut = matched.withColumn("left", _without_lines(min_left_percent)("text", "dropped"))
    return cut.select(
        *[F.col("left" if name == "text" else own[name]).alias(name) for name in own if name not in ("n_lines", "n_dropped")],
        (length - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.when(F.char_length("left") < length, F.size("dropped")).otherwise(0).cast("long").alias("n_dropped"),
    )
