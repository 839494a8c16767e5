"""Personal data in unusual forms. All names, numbers and addresses are made up for the tests."""

import random

from adpath.llm.pii import exact_spans, find_personal_data, passes_luhn, redact

SCHEMA = "doc_id long, text string, kind string, exact string, row string"


def made_up_card(draw):
    digits = "".join(draw.choice("0123456789") for _ in range(15))
    return next(digits + last for last in "0123456789" if passes_luhn(digits + last))


def corpus(spark):
    """Texts with exact finds to learn from, then texts with what no exact pattern finds."""
    draw = random.Random(4)
    words = "the river runs past old stones and people walk there when evening comes".split()
    prose = lambda: " ".join(draw.choice(words) for _ in range(draw.randint(4, 12)))
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    name = lambda: draw.choice(words) + number(2)
    texts = []
    for _ in range(400):
        finds = [f"{name()}@{name()}.example", f"+{number(2)} {number(3)} {number(3)} {number(4)}", ".".join(str(draw.randint(1, 250)) for _ in range(4)), made_up_card(draw)]
        texts.append(f"{prose()} {draw.choice(finds)} {prose()} {draw.choice(finds)} {prose()}")
    hidden = [(f"{number(3)} {number(3)} {number(4)}", "phone") for _ in range(100)] + [(f"{name()} (at) {name()}.example", "email") for _ in range(100)]
    plain = [f"order {number(3)} {number(3)} {number(4)}" for _ in range(50)] + [f"version {number(1)}.{number(2)}.{number(2)}" for _ in range(50)]
    first = len(texts)
    texts += [f"{prose()} {span} {prose()}" for span, _ in hidden] + [f"{prose()} {other} {prose()}" for other in plain] + [None, "", "x" * 200_000 + " 5"]
    rows = [(i, text, "a", "b", "c") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), texts, first, hidden, plain


def test_unusual_forms_are_found_and_lookalikes_left_alone(spark):
    docs, texts, first, hidden, plain = corpus(spark)
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in rows[i].exact] == exact_spans(text or "")
    caught = {"phone": 0, "email": 0}
    for i, (span, kind) in enumerate(hidden, first):
        caught[kind] += any(texts[i][s.start : s.end] == span for s in rows[i].added)
    assert caught["phone"] >= 90 and caught["email"] >= 90
    wrong = sum(bool(rows[i].added) for i in range(first + len(hidden), len(texts)))
    assert wrong <= 5
    text = {r.doc_id: r.text for r in redact(docs).collect()}
    assert "[email]" in text[first + 150] and "(at)" not in text[first + 150] and text[len(texts) - 3] is None


def test_tables_without_finds(spark):
    docs = spark.createDataFrame([(1, "nothing here", "", "", ""), (None, None, "", "", "")], SCHEMA)
    assert all(not r.exact and not r.added for r in find_personal_data(docs).collect())
    assert find_personal_data(docs.limit(0)).collect() == []


def test_every_exact_find_is_learnt_from(spark, monkeypatch):
    from adpath.llm import pii

    learnt = []

    class Trees(pii.GBTClassifier):
        def fit(self, rows):
            learnt.append(rows.agg({"n": "sum"}).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(pii, "GBTClassifier", Trees)
    # One address of a reserved range and one made-up mail address in each text.
    rows = spark.range(12_000).selectExpr("id AS doc_id", "concat('from 192.0.2.', id % 250, ' by user', id, '@host.example') AS text")
    assert pii.find_personal_data(rows).count() == 12_000
    # Two examples of each find, of which a quarter is kept out to set the thresholds.
    assert abs(learnt[0] - 0.75 * 48_000) < 1_500
