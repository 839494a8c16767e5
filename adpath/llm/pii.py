"""Finds personal data: mail and IP addresses, card and phone numbers.

Exact patterns with their checks find most of it. Written in other ways, such
as a phone number without country code, it escapes them. So generators of high
recall propose more spans, which may overlap, and gradient-boosted trees judge
these by their format and context.

The trees learn from spans whose truth is known. What the exact patterns confirm
is rewritten in forms that they miss (right), and turned into what only looks alike,
such as an order number, a date or a card number that fails its check (wrong). What merely
isn't confirmed teaches nothing, as it may be just what is looked for. All
examples count: those that look the same to the trees are one row with their number as
its weight, and each kind weighs the same in total. A quarter of the examples isn't learnt from but sets
each kind's threshold, at which nearly all accepted spans must be right. Exact finds are never dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpath.llm.components import saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_PROPOSED = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{2,64})+"),
    "ip": re.compile(r"(?<![\d.])\d{1,3}(?: ?(?:\.|[(\[](?:\.|dot)[)\]]) ?\d{1,3}){3}(?![\d.])"),
    "card": re.compile(r"(?<!\d)\d{4}(?:[ ._/-]?\d{2,6}){2,4}(?!\d)"),
    "phone": re.compile(r"(?<!\d)[+(]?\d{1,4}(?:[ ()./-]{1,2}\d{2,4}){2,4}(?!\d)"),
}
_CUES = {
    "email": re.compile(r"mail|contact|write", re.I),
    "card": re.compile(r"card|visa|credit|kart", re.I),
    "phone": re.compile(r"phone|tel|call|mobil|fax", re.I),
    "other": re.compile(r"version|licen|page|isbn|order|no\.|nr\.", re.I),
}
_OTHER_WORDS = ("order", "version", "page", "isbn", "no.")
_DATE = re.compile(r"(?:19|20)\d\d([-./ ])[01]?\d\1[0-3]?\d|[0-3]?\d([-./ ])[01]?\d\2(?:19|20)\d\d")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of everything that a pattern and its check confirm."""
    found = [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def describe(text: str, before: str, after: str, kind: int) -> list[float]:
    """Format and context of a proposed span."""
    groups = re.findall(r"\d+", text)
    digits = "".join(groups)
    lengths = [len(g) for g in groups] or [0]
    return [
        float(x)
        for x in (
            kind, len(text), len(digits), len(groups), lengths[0], lengths[-1], max(lengths), sum(map(str.isalpha, text)),
            text.count("."), text.count("-"), text.count(" "), text.count("("), "@" in text, passes_luhn(digits) if digits else 0, bool(_DATE.fullmatch(text)),
            not before[-1:].strip(), not after[:1].strip(), *[bool(cue.search(before)) for cue in _CUES.values()],
        )
    ]


def rewritten(text: str, kind: str, pick: int) -> str:
    """A confirmed span in one of the forms that the exact patterns miss."""
    if kind == "email":
        name, host = text.split("@")
        return (f"{name} (at) {host}", f"{name}[at]{host}", f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name} @ {host}")[pick % 4]
    if kind == "ip":
        return text.replace(".", ("[.]", " . ", "(dot)")[pick % 3])
    if kind == "card":
        return " ".join(re.findall(r"\d{1,4}", re.sub(r"\D", "", text))).replace(" ", "./_"[pick % 3])
    local = re.sub(r"^\+\d{1,3}[ .-]?", "", text)
    return (local, re.sub(r"\D+", " ", local).strip(), re.sub(r"\D+", "-", local).strip("-"), re.sub(r"\D+", ".", local).strip("."))[pick % 4]


def lookalike(text: str, before: str, kind: str, pick: int) -> tuple[str, str]:
    """Something of a confirmed span's digits and form that is no personal data, and what stands before it."""
    digits = re.sub(r"\D", "", text) + f"{pick % 9000 + 1000}"
    word = f"{before[:12]} {_OTHER_WORDS[pick % 5]} "
    if kind == "email":
        return (f"{digits[:1]} @ {digits[1:3]}.{digits[2:4]}", f"{digits[:2]}@{digits[:1]}.{digits[1:3]}")[pick % 2], before
    if kind == "card":
        last = digits[-5]
        return rewritten(digits[:-5] + str((int(last) + 1 + pick % 8) % 10), kind, pick), before
    if kind == "phone" and pick % 3 == 0:
        return f"20{digits[-2:]}-{pick % 12 + 1:02d}-{pick % 28 + 1:02d}", before
    if kind == "phone" and pick % 3 == 1:
        return f"{digits[0]}.{digits[1:3]}.{digits[3:5]}", word
    return rewritten(text, kind, pick), word


def _free_of(exact: list[tuple[int, int, int]]):
    """Tells whether a span overlaps no exact one."""
    spans = sorted((start, end) for _, start, end in exact)
    starts, ends = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    return free


def _proposals(text: str, exact: list[tuple[int, int, int]]) -> list[dict]:
    """Spans to judge, and examples to learn from, which have a label and no place."""
    out, free = [], _free_of(exact)
    for number, start, end in exact:
        kind, found = KINDS[number], text[start:end]
        before, after, pick = text[max(0, start - 24) : start], text[end : end + 1], crc32(found.encode("utf-8", "replace"))
        other, before_other = lookalike(found, before, kind, pick)
        for label, example, context in ((1.0, rewritten(found, kind, pick), before), (0.0, other, before_other)):
            out.append({"kind": number, "start": -1, "end": -1, "label": label, "features": describe(example, context, after, number)})
    for number, kind in enumerate(KINDS):
        if kind == "email":
            places = [(max(0, m.start() - 70), m.end() + 300) for m in re.finditer(r"@|[(\[]at[)\]]", text)]
        else:
            places = [(0, len(text))] if _DIGIT.search(text) else []
        for start, end in sorted({m.span() for lo, hi in places for m in _PROPOSED[kind].finditer(text, lo, hi)}):
            found = text[start:end]
            if not free(start, end) or kind == "card" and not passes_luhn(re.sub(r"\D", "", found)):
                continue
            if kind == "ip" and any(int(part) > 255 for part in re.findall(r"\d+", found)):
                continue
            features = describe(found, text[max(0, start - 24) : start], text[end : end + 1], number)
            out.append({"kind": number, "start": start, "end": end, "label": None, "features": features})
    return out


#: Steps in which thresholds are set.
CHANCES = 10_000

_SPANS = "array<struct<kind:int,start:int,end:int>>"
_PROPOSALS = "array<struct<kind:int,start:int,end:int,label:double,features:array<double>>>"


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        texts = [t or "" for t in rows["text"]]
        exact = [exact_spans(t) for t in texts]
        yield pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "exact": [[dict(zip(("kind", "start", "end"), s)) for s in e] for e in exact],
                "proposed": [_proposals(t, e) for t, e in zip(texts, exact)],
            }
        )


def find_personal_data(documents: DataFrame, precision: float = 0.98) -> DataFrame:
    """Spans of personal data in each text.

    Needs ``doc_id`` and ``text``. Returns ``doc_id, exact, added``: arrays of
    ``(kind, start, end)`` in code points, where ``kind`` numbers ``KINDS``. Added
    spans don't overlap exact ones or each other. The trees learn from the examples
    of all exact spans but a quarter; a kind gets added spans only if a threshold
    reaches the asked ``precision`` on that quarter. Null and empty texts have no
    spans. Rows with null or repeated ids are searched one by one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    searched = texts.mapInPandas(_search, f"doc_id {id_type}, exact {_SPANS}, proposed {_PROPOSALS}")
    searched = saved(searched.withColumn("row", F.monotonically_increasing_id()))
    spans = searched.select("row", "doc_id", F.explode("proposed").alias("p")).select("row", "doc_id", "p.*")
    # Drawn by document, as examples that look the same must fall into both parts.
    kept_out = F.pmod(F.xxhash64("doc_id", "kind", "features"), F.lit(4)) == 0
    examples = spans.where("label IS NOT NULL").groupBy("kind", "label", "features", kept_out.alias("kept_out")).agg(F.count("*").alias("n"))
    examples = saved(examples.withColumn("vector", array_to_vector("features")))
    learnt = examples.where("NOT kept_out")
    totals = {row.kind: row.n for row in learnt.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    if learnt.select("label").distinct().count() < 2:
        return searched.select("doc_id", "exact", F.array().cast(_SPANS).alias("added"))
    share = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(sum(totals.values()) / len(totals) / n)) for kind, n in totals.items()])
    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=12, maxDepth=4, seed=7, checkpointInterval=-1)
    trees = trees.fit(learnt.withColumn("weight", F.col("n") * share))
    chance = F.floor(vector_to_array("probability")[1] * CHANCES)
    judged = trees.transform(examples.where("kept_out")).groupBy("kind", chance.alias("chance"))
    judged = judged.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).toPandas()
    least = {}
    for kind, own in judged.groupby("kind"):
        own = own.sort_values("chance", ascending=False)
        good = own["chance"][own["right"].cumsum() / own["n"].cumsum() >= precision]
        if len(good):
            least[int(kind)] = max(CHANCES // 2, int(good.iloc[-1]))
    accepted = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(value)) for kind, value in least.items()], F.lit(2 * CHANCES))
    open_ = spans.where("start >= 0").withColumn("vector", array_to_vector("features"))
    found = trees.transform(open_).select("row", "kind", "start", "end", chance.alias("chance")).where(F.col("chance") >= accepted)

    @F.pandas_udf(_SPANS)
    def without_overlaps(found: pd.Series) -> pd.Series:
        def choose(spans) -> list[dict]:
            out: list[tuple] = []
            for span in sorted(spans, key=lambda s: (-s["chance"], s["start"], -s["end"], s["kind"])):
                at = bisect_left(out, (span["start"],))
                if (at == 0 or out[at - 1][1] <= span["start"]) and (at == len(out) or span["end"] <= out[at][0]):
                    out.insert(at, (span["start"], span["end"], span["kind"]))
            return [{"kind": kind, "start": start, "end": end} for start, end, kind in out]

        return pd.Series([choose(s) for s in found], dtype=object)

    added = found.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "chance")).alias("found"))
    added = added.select("row", without_overlaps("found").alias("added"))
    return searched.join(added, "row", "left").select("doc_id", "exact", F.coalesce("added", F.array().cast(_SPANS)).alias("added"))


def redact(documents: DataFrame, **options) -> DataFrame:
    """Documents with each span of personal data replaced by its kind in brackets. Needs a unique ``doc_id``."""

    @F.pandas_udf("string")
    def replaced(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, spans) -> str | None:
            end = len(text or "")
            parts: list[str] = []
            for span in sorted(spans if spans is not None else [], key=lambda s: (-s["end"], s["start"])):
                if span["end"] <= end:
                    parts += [text[span["end"] : end], f"[{KINDS[span['kind']]}]"]
                    end = span["start"]
            return text if not parts else "".join([text[:end], *reversed(parts)])

        return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)

    found = find_personal_data(documents, **options).select("doc_id", F.concat("exact", "added").alias("_spans"))
    joined = documents.join(found, "doc_id", "left")
    return joined.select(*[replaced("text", "_spans").alias(c) if c == "text" else F.col(c) for c in documents.columns])
