"""The text operators on small rows made up for the tests, odd ones included."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adpath.llm.decontaminate import drop_contaminated, find_contamination
from adpath.llm.html_text import main_text
from adpath.llm.line_dedup import drop_common_lines
from adpath.llm.lm_scoring import score_texts
from adpath.llm.mixing import mix_sources
from adpath.llm.near_dedup import _walk, near_duplicate_groups
from adpath.llm.pii import exact_spans
from adpath.llm.quality import score_quality
from adpath.llm.repeated_text import Runs, remove_repeated_text
from adpath.llm.warc import read_warc, write_warc

WORDS = [f"word{i}" for i in range(120)]
SCHEMA = "doc_id long, text string, source string, hash string"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "a" if i % 2 else None, "x") for i, text in enumerate(texts)], SCHEMA)


def test_near_duplicates(spark):
    edited = [*WORDS[:60], "changed", *WORDS[61:]]
    texts = [" ".join(WORDS), " ".join(edited), " ".join(WORDS).upper(), "alone", None, "", "  "]
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert found == {0: (0, True), 1: (0, False), 2: (0, False), **{i: (i, True) for i in (3, 4, 5, 6)}}


def test_near_duplicates_among_many_texts_of_one_template(spark):
    template, tails = [f"form{i}" for i in range(170)], []
    for i in range(2000):
        own = [f"own{i}x{k}" for k in range(30)]
        tails.append(tails[i - 7][:12] + own[12:] if i % 20 == 7 else own)
    texts = [template + tail for tail in tails]
    sets = [{tuple(text[k : k + 5]) for k in range(len(text) - 4)} for text in texts]
    # All pairs by brute force; shingles of a single text are in no intersection.
    number = Counter(shingle for own in sets for shingle in own)
    column = {shingle: k for k, shingle in enumerate(s for s, n in number.items() if n > 1)}
    held = np.zeros((len(sets), len(column)), np.float32)
    for i, own in enumerate(sets):
        held[i, [column[s] for s in own if s in column]] = 1
    common, size = held @ held.T, np.array([len(own) for own in sets])
    a, b = np.nonzero(np.triu(common >= 0.8 * (size[:, None] + size - common), 1))
    assert len(a) == 100 and not set(a) & set(b)
    found = near_duplicate_groups(documents(spark, [" ".join(text) for text in texts])).where("NOT kept").collect()
    assert {(r.component_id, r.doc_id) for r in found} == set(zip(a.tolist(), b.tolist()))


def test_a_large_group_of_near_copies_gives_few_candidates():
    # Made-up sketches: copies of one, with some values changed.
    draw, n = np.random.default_rng(3), 3000
    sketch = np.tile(draw.integers(0, 256, 64, dtype=np.uint8), (n, 1))
    changed = draw.random((n, 64)) < 0.06
    sketch[changed] = draw.integers(0, 256, changed.sum())
    rows = [pa.array(range(n)), pa.array([0] * n, pa.int32()), pa.array([bytes(16)] * n), pa.array([row.tobytes() for row in sketch])]
    batch = pa.record_batch(rows, names=["doc_id", "tree", "key", "sketch"])
    pairs = pa.Table.from_batches(_walk(0.6, 0.9, 24)([batch]))
    assert set(pairs.column("a").to_pylist()) | set(pairs.column("b").to_pylist()) == set(range(n))
    assert pairs.num_rows < 3 * n


def test_common_lines(spark):
    texts = [f"line {i}\n Menu\t\n\nend {i}" for i in range(3)] + [None, "menu"]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(documents(spark, texts), 4).collect()}
    assert found == {**{i: (f"line {i}\n\nend {i}", 4, 1) for i in range(3)}, 3: ("", 1, 0), 4: ("", 1, 1)}


def test_benchmark_passages(spark):
    items = spark.createDataFrame([("q1", " ".join(WORDS[:12])), ("q2", "Tiny item"), ("q3", None)], "item_id string, text string")
    texts = ["so " + ", ".join(WORDS[1:12]) + " end", " ".join(WORDS[:9]), "a tiny ITEM", None]
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_contamination(documents(spark, texts), items).collect()}
    assert found == {0: (13, 11, ["q1"]), 1: (9, 0, []), 2: (3, 2, ["q2"]), 3: (0, 0, [])}


def test_benchmark_passages_in_documents_without_an_id(spark):
    items = spark.createDataFrame([("q1", " ".join(WORDS[:12]))], "item_id string, text string")
    texts = ["so " + " ".join(WORDS[:12]), "nothing of it", None]
    docs = spark.createDataFrame([(None, text) for text in texts] + [(1, texts[0]), (2, "other")], "doc_id long, text string")
    found = {(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in find_contamination(docs, items).collect()}
    assert found == {(None, 13, 12, True), (None, 3, 0, False), (None, 0, 0, False), (1, 13, 12, True), (2, 1, 0, False)}
    assert {tuple(r) for r in drop_contaminated(docs, items).collect()} == {(None, texts[1]), (None, None), (2, "other")}


def test_repeated_text(spark):
    shared = "".join(chr(97 + i * i % 26) + str(i) for i in range(20))
    texts = [f"first {shared} one", f"other {shared}!", "short", None, "é" * 40]
    length = len(shared) - 2
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeated_text(documents(spark, texts), length).collect()}
    assert found[0] == (len(shared) + 1, b"first one") and found[1] == (len(shared) + 1, b"other!")
    assert found[2] == (0, b"short") and found[3] == (0, b"") and found[4] == (80, b"")


def test_scores_and_quality(spark):
    docs = documents(spark, [" ".join(WORDS), " ".join(WORDS[:50]), "unseen", None])
    scores = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id = 0")).collect()}
    assert [scores[i].n_known for i in range(4)] == [121, 51, 1, 1]
    assert scores[1].score > scores[1].base_score
    kept = {r.doc_id: r.kept for r in score_quality(docs).collect()}
    assert kept[2] is False and kept[3] is False


@pytest.mark.parametrize("max_filter_mb", [0, 0.005])
def test_scores_do_not_depend_on_the_room_for_the_filter(spark, max_filter_mb):
    texts = [" ".join(WORDS[(i * j * j + i) % 97] for j in range(60)) for i in range(40)] + ["unseen words", "", None]
    docs = documents(spark, texts)
    training = docs.where("doc_id % 3 > 0")
    whole = {r.doc_id: r.score for r in score_texts(docs, training).collect()}
    tight = {r.doc_id: r.score for r in score_texts(docs, training, max_filter_mb=max_filter_mb).collect()}
    assert tight == pytest.approx(whole, rel=1e-9)


def test_mix_meets_targets(spark):
    rows = mix_sources(documents(spark, [" ".join(WORDS[: 20 + i]) for i in range(30)] + [None])).collect()
    for source in (None, "a"):
        own = [r for r in rows if r.source == source]
        assert sum(d.words for r in own for d in r.draws) == round(own[0].target)
    assert all(sum(d.words for d in r.draws) <= 2 * r.size for r in rows)


def test_archive_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(3, "u", "<p>é"), (1, "v", "<p>é"), (2, None, None)], "page_id long, url string, html string")
    write_warc(pages, f"file://{scratch_dir}/archive")
    rows = {r.page_id: r for r in read_warc(spark, f"file://{scratch_dir}/archive").collect()}
    assert (rows[3].record_type, rows[3].refers_to, rows[3].payload_bytes) == ("revisit", 1, 5)
    assert bytes(rows[1].payload).decode() == "<p>é" and bytes(rows[2].payload) == b""
    with pytest.raises(FileExistsError):
        write_warc(pages, f"file://{scratch_dir}/archive")


@pytest.mark.parametrize("opening", ["<div>", "<div class=content>", "<div role=main>", "<div id='main'>"])
def test_short_lists_and_tables_stay_in_articles_without_an_article_element(opening):
    prose = "The committee met on Monday and agreed on a plan for the old harbour."
    items = ["Three short words", "Two boats", "One new pier", "Some more benches"]
    page = (
        "<ul><li><a href=x>Home</a></li><li><a href=y>All news</a></li></ul>"
        f"{opening}<h1>Harbour plan</h1><p>{prose}</p><ul>{''.join(f'<li>{x}</li>' for x in items)}</ul><p>{prose}</p>"
        "<table><tr><td>Cost</td><td>3 million</td></tr></table></div><footer><p>All about us.</p></footer>"
    )
    assert main_text(page).split("\n") == ["Harbour plan", prose, *items, prose, "Cost", "3 million"]


def test_main_text_and_personal_data():
    page = "<nav><a href=x>Home</a></nav><article><h1>News</h1><p>A &amp; B  met.</p><div class=ad>Buy!</div></article>"
    assert main_text(page) == "News\nA & B met." and main_text(None) == ""
    # Made-up address and the usual test card number.
    assert exact_spans("me@host.example 4111 1111 1111 1111 1.2.3.999") == [(0, 0, 15)]
    assert exact_spans("card 4111-1111-1111-1111.") == [(2, 5, 24)]


def test_hashing_long_texts_takes_little_memory():
    data = np.random.default_rng(1).integers(97, 123, 2_000_000, dtype=np.uint8)
    tracemalloc.start()
    for _ in Runs(200).blocks(data, np.arange(0, len(data) + 1, 2000)):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
