"""The corpus pipeline on documents made up for the test: copies, near copies, leaks, junk and clashing columns."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped string, _name string, place string, count int"


def test_one_text_of_many_copies_stays_and_leaks_go(spark, scratch_dir):
    draw = random.Random(8)
    words = ["".join(draw.choice("abdehilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(3000)]

    def prose(lines):
        return [" ".join(draw.choice(words) for _ in range(14)).capitalize() + "." for _ in range(lines)]

    copied, edited, leaked = prose(8), prose(12), " ".join(draw.choice(words) for _ in range(30))
    notice = "Read our terms before you go on."
    texts = ["\n".join(copied)] * 20
    texts += ["\n".join([*edited[:i], edited[i] + " Really.", *edited[i + 1 :]]) for i in range(12)]
    texts += ["\n".join([*prose(6), notice]) for _ in range(40)]
    texts += ["\n".join([*prose(2), leaked]), "buy!! " * 60, None, ""]
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), "x", "y", "z", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir).checkpoint()
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")], name
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert {i for i in kept if i < 20} == {0} and kept[0] == texts[0]
    assert {i for i in kept if 20 <= i < 32} == {20} and kept[20] == texts[20]
    assert {i for i in kept if i >= 32} == set(range(32, 72))
    assert all(kept[i] == texts[i].removesuffix("\n" + notice) for i in range(32, 72))

    mixed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {row.doc_id for row in mixed} <= set(kept) and len({row.doc_id for row in mixed}) > 30
