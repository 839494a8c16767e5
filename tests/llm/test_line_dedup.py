"""Removal of common lines, compared with a plain count over all documents."""

import random

from adpath.llm.line_dedup import WHITE_SPACE, drop_common_lines


def dropped_by_hand(texts, min_documents):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE_SPACE))

    counts = {}
    for text in texts:
        for k in {key(line) for line in (text or "").split("\n")} - {""}:
            counts[k] = counts.get(k, 0) + 1
    return [
        "\n".join(line for line in (text or "").split("\n") if counts.get(key(line), 0) < min_documents) for text in texts
    ]


def test_equals_a_plain_count_with_lines_of_every_frequency(spark):
    draw = random.Random(3)
    lines = ["Everywhere", " everywhere\t", "", "ÄRGER", "ärger", *[f"line {i}" for i in range(60)]]
    texts = [None, "", "\n\n", "Everywhere\n" * 3000]
    texts += ["\n".join(draw.choice(lines[: draw.choice([2, 6, 65])]) for _ in range(draw.randrange(1, 30))) for _ in range(400)]
    rows = [(None if i % 50 == 7 else i % 390, text, i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pieces long").repartition(5)
    found = drop_common_lines(documents, min_documents=40).collect()
    assert {r.pieces: r.text for r in found} == dict(enumerate(dropped_by_hand(texts, 40)))
    assert all(r.n_lines == (texts[r.pieces] or "").count("\n") + 1 for r in found)


def test_no_documents_and_no_common_lines(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(empty).count() == 0
    single = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    assert [(r.text, r.n_dropped) for r in drop_common_lines(single).collect()] == [("a\nb", 0)]
