"""Measures of the quality rules, compared with plain counts."""

import random

from pyspark.sql import functions as F

from adpath.llm.quality import BLOCK, RULES, text_measures


def test_distinct_words_are_counted_per_block(spark):
    draw = random.Random(5)
    counts = [0, 1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK, 7 * BLOCK + 3]
    words = [[f"w{draw.randrange(300)}" for _ in range(n)] for n in counts]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "i int, text string")
    found = {r.i: r.n for r in rows.select("i", text_measures(F.col("text"))["words"]["n_distinct"].alias("n")).collect()}
    assert found == {i: sum(len(set(w[at : at + BLOCK])) for at in range(0, len(w), BLOCK)) for i, w in enumerate(words)}


def test_variety_does_not_depend_on_length(spark):
    prose, junk = [f"w{i % 450}" for i in range(BLOCK)], [f"w{i % 50}" for i in range(BLOCK)]
    rows = [(kind, " ".join(words * times)) for kind, words in (("prose", prose), ("junk", junk)) for times in (1, 3, 4, 40)]
    measured = spark.createDataFrame(rows, "kind string, text string").select("kind", text_measures(F.col("text"))["words"].alias("w")).select("kind", "w.*")
    against, keep = RULES["variety"]
    votes = {(r.kind, r.against, r.keep) for r in measured.selectExpr("kind", f"{against} AS against", f"{keep} AS keep").collect()}
    assert votes == {("prose", False, True), ("junk", True, False)}
