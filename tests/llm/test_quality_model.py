"""Learned quality on texts made up for the tests: prose against shouting and repeats."""

import random

from adpath.llm.quality_model import score_by_examples

SCHEMA = "doc_id long, text string, score string, label string"


def made_up_texts(n):
    """Half plain sentences, half junk of the kinds that quality labels reject."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abdehilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    for i in range(n):
        text = [draw.choice(words) for _ in range(draw.randint(20, 120))]
        if i % 2:
            yield i, " ".join(text).capitalize() + ".", 1
        elif i % 4:
            yield i, " ".join(w.upper() + "!!" for w in text), 0
        else:
            yield i, " ".join(w for w in text[:8] for _ in range(12)), 0


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up_texts(600))
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "word " * 150_000), (None, "No id here."), (1, "A repeated id.")]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text, _ in rows] + [(*row, None, None) for row in odd], SCHEMA)
    labels = spark.createDataFrame(
        [(i, label, 1) for i, _, label in rows if i % 5] + [(None, 1, 1), (1000, None, 1), (1001, 7, 1), (5000, 1, 1)],
        "doc_id long, quality int, text int",
    )
    found = score_by_examples(docs, labels).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found if r.doc_id not in (None, 1)}
    assert all((score[i] > 0.5) == label for i, _, label in rows if i % 5 == 0)
    assert score[1000] == score[1001] == score[1002]
    again = {r.doc_id: r.score for r in score_by_examples(docs.repartition(5), labels).collect() if r.doc_id not in (None, 1)}
    assert all(abs(again[i] - score[i]) < 1e-6 for i in score)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text", "", "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [tuple(r) for r in score_by_examples(docs, none).collect()] == [(1, 0.5)]
    assert score_by_examples(docs.limit(0), none).collect() == []
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert score_by_examples(docs, one).first().score > 0.5
