"""Importance resampling compared with a plain statement of it, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from adpath.llm.resampling import resample_documents, run_crcs

SCHEMA = "doc_id long, text string, weight string, score string, place string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text, most=2):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_runs_follow_from_running_ones():
    texts = ["Hello, World! é x", None, "", "a b c", "ÀB-cd 12", "z" * 70_000 + " q", "end"]
    crcs, owner, count = run_crcs(pa.array(texts), 3)
    wanted = [[(zlib.crc32(r.encode()), i) for r in runs(t, 3)[1]] for i, t in enumerate(texts)]
    assert sorted(zip(crcs.tolist(), owner.tolist())) == sorted(sum(wanted, []))
    assert count.tolist() == [runs(t)[0] for t in texts]


def by_hand(rows, targets, buckets, percent, min_words):
    count = lambda texts: Counter(zlib.crc32(r.encode()) % buckets for t in texts for r in runs(t)[1])
    s, t = count(text for _, text in rows), count(targets)
    size, target_size = s.total() + buckets, t.total() + buckets
    out = []
    for doc_id, text in rows:
        words, found = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * target_size))) for b in (zlib.crc32(r.encode()) % buckets for r in found)]
        weight = sum(gains) // len(gains) if gains else 0
        chance = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out.append((words >= min_words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    fit = sorted((r for r in out if r[0]), key=lambda r: (-r[4], r[1]))
    rank = {r[1]: i + 1 for i, r in enumerate(fit[: percent * len(fit) // 100])}
    return {(*r[1:], rank.get(r[1])) for r in out}


def test_weights_and_draw(spark):
    draw = random.Random(2)
    words = ["tree", "Sea", "été", "stone", "42", "light", "wind", "x-ray"]
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(1, 40)))) for i in range(300)] + [(300, None), (301, ""), (302, "..."), (303, rows_text := "tree sea " * 60_000), (304, rows_text)]
    targets = ["tree sea tree", None, "light", ""]
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(7)
    target = spark.createDataFrame([(text,) for text in targets], "text string")
    found = resample_documents(docs, target, buckets=500).collect()
    assert {tuple(r) for r in found} == by_hand(rows, targets, 500, 25, 20) and len(found) == len(rows)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two " * 15, "", "", ""), (1, "one two " * 15, "", "", "")], SCHEMA)
    nothing = docs.select("text").limit(0)
    assert resample_documents(docs.limit(0), nothing).collect() == []
    found = resample_documents(docs, nothing, percent=50).collect()
    assert len(found) == 2 and sorted(r["rank"] or 0 for r in found) == [0, 1]
