"""Document quality by weak supervision, in DataFrame expressions only.

Several rules look at each text and vote for keeping it, against it, or
abstain. How far each rule can be trusted isn't set by hand:
expectation-maximisation estimates it from how the rules agree over the whole
corpus. A document's verdict is the probability that it is good, given all its
votes and the estimated accuracies, so one mistaken rule can't reject it.

Votes are summed up per pattern before the estimation, and there are at most
``3 ** len(RULES)`` patterns, however large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpath.llm.components import saved, written
from adpath.llm.line_dedup import WHITE_SPACE

_SPACES = r"[ \t-\r]"
WINDOW = 8
#: Words in which distinct ones are counted; texts repeat common words the more, the longer they are.
BLOCK = 500


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` has lambdas."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{_SPACES}+"))


def _distinct_words(hashes: Column) -> Column:
    """Distinct words of each block of a text, summed up."""
    blocks = F.sequence(F.lit(0), F.floor(F.size(hashes) / BLOCK).cast("int"))
    return F.aggregate(blocks, F.lit(0), lambda total, i: total + F.size(F.array_distinct(F.slice(hashes, i * BLOCK + 1, BLOCK))))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur again in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def of_order(rows: Column) -> Column:
            again = F.filter(
                rows,
                lambda row, k: F.coalesce(F.get(rows, k - 1)["x"] == row["x"], F.lit(False))
                | F.coalesce(F.get(rows, k + 1)["x"] == row["x"], F.lit(False)),
            )
            return _let(
                F.sort_array(F.transform(again, lambda row: row["i"])),
                lambda at: F.aggregate(
                    F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
            )

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ordered, of_order))

    starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
    return F.when(F.size(hashes) <= WINDOW, 0).otherwise(_let(windows, covered))


def _count(text: Column, kind: str) -> Column:
    """Characters of a kind; cutting out whole runs is far cheaper than listing every match."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"{kind}+", ""))


def text_measures(text: Column) -> Column:
    """Counts that the rules look at, as one struct. A null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def of_words(hashes: Column) -> Column:
        return F.struct(
            F.size(hashes).alias("n_words"),
            _distinct_words(hashes).alias("n_distinct"),
            F.size(F.filter(hashes, lambda h, i: F.coalesce(F.get(hashes, i + 1) == h, F.lit(False)))).alias("n_stutters"),
            _repeated_words(hashes).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return F.struct(
        _let(F.transform(_words(text), lambda w: F.xxhash64(w)), of_words).alias("words"),
        F.char_length(F.regexp_replace(text, f"{_SPACES}+", "")).alias("word_chars"),
        _count(text, "[#*$%&|<>]").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"(?:^|\s)[#*$%&|<>]+(?=\s|$)")).alias("n_lone_symbols"),
        _count(text, r"\p{L}").alias("n_letters"),
        _count(text, r"\p{Lu}").alias("n_capitals"),
        _let(F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.struct(
            F.size(h).alias("n_lines"), (F.size(h) - F.size(F.array_distinct(h))).alias("n_dup_lines")
        )).alias("lines"),
    )


def _vote(against: str, keep: str) -> Column:
    return F.when(F.expr(against), -1).when(F.expr(keep), 1).otherwise(0)


#: Each rule: when it votes against a document, and when for it; else it abstains.
#: Every common kind of junk is seen by two rules at least.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.05 * n_words"),
    "lone_symbols": ("n_lone_symbols > 0.1 * n_words", "n_lone_symbols <= 0.05 * n_words"),
    "letters": ("n_letters < 0.8 * word_chars", "n_letters >= 0.88 * word_chars"),
    "capitals": ("n_capitals > 0.3 * n_letters", "n_capitals <= 0.15 * n_letters"),
    "stutters": ("n_stutters > 0.1 * n_words", "n_stutters <= 0.05 * n_words"),
    "variety": ("n_distinct < 0.25 * n_words", "n_distinct >= 0.35 * n_words"),
    "repeats": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "lines": ("n_dup_lines > 0.3 * n_lines AND n_dup_lines > 2", "n_dup_lines <= 0.1 * n_lines"),
    "word_length": ("word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
}
#: Starting estimates: how often a rule that votes is against a good and against a bad document.
AGAINST_GOOD, AGAINST_BAD, GOOD_SHARE = 0.02, 0.3, 0.85
#: Weight of the starting estimates, as a share of the corpus.
TRUST = 0.1


def _log_odds(rates: dict[str, tuple[float, float]], share: float) -> Column:
    """Log odds of a good document, given its votes."""
    total = F.lit(math.log(share / (1 - share)))
    for name, (good, bad) in rates.items():
        vote = F.col(f"vote_{name}")
        total += F.when(vote < 0, math.log(good / bad)).when(vote > 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    return total


def estimate_rules(votes: DataFrame, rounds: int = 10) -> tuple[dict[str, tuple[float, float]], float]:
    """How often each rule votes against good and bad documents, and the share of good ones.

    ``votes`` has one column ``vote_<rule>`` per rule. Without rows, the starting
    estimates come back.
    """
    patterns = saved(votes.groupBy([f"vote_{name}" for name in RULES]).agg(F.count("*").alias("n")).coalesce(1))
    rates, share = dict.fromkeys(RULES, (AGAINST_GOOD, AGAINST_BAD)), GOOD_SHARE
    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("n") / (1 + F.exp(-_log_odds(rates, share))))
        weighed = weighed.withColumn("bad", F.col("n") - F.col("good"))
        sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
        for name in RULES:
            vote = F.col(f"vote_{name}")
            for kind in ("good", "bad"):
                sums.append(F.sum(F.when(vote < 0, F.col(kind)).otherwise(0)).alias(f"{kind}_against_{name}"))
                sums.append(F.sum(F.when(vote != 0, F.col(kind)).otherwise(0)).alias(f"{kind}_voted_{name}"))
        total = weighed.agg(*sums).first()
        if not total["n"]:
            break
        held = TRUST * total["n"]
        rates = {
            name: tuple(
                (total[f"{kind}_against_{name}"] + held * start) / (total[f"{kind}_voted_{name}"] + held)
                for kind, start in (("good", AGAINST_GOOD), ("bad", AGAINST_BAD))
            )
            for name in RULES
        }
        share = (total["good"] + held * GOOD_SHARE) / (total["n"] + held)
    return rates, share


def _measured(documents: DataFrame, *columns: str | Column) -> DataFrame:
    # Exploding an array of one computes the measures once; as a plain column they
    # could be computed again for every rule that a filter pushes down.
    one = documents.select(*columns, F.explode(F.array(text_measures(F.col("text")))).alias("_m"))
    flat = {c: f"_m.words.{c}" for c in ("n_words", "n_distinct", "n_stutters", "n_repeat_words")}
    flat |= {c: f"_m.{c}" for c in ("word_chars", "n_symbols", "n_lone_symbols", "n_letters", "n_capitals")}
    flat |= {c: f"_m.lines.{c}" for c in ("n_lines", "n_dup_lines")}
    return one.withColumns({c: F.col(path).cast("long") for c, path in flat.items()}).drop("_m")


def _voted(measured: DataFrame) -> DataFrame:
    return measured.withColumns({f"vote_{name}": _vote(*rule) for name, rule in RULES.items()})


def _judged(voted: DataFrame, rates: dict, share: float, min_words: int, max_repeat_percent: int) -> DataFrame:
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = voted.withColumns({"quality": 1 / (1 + F.exp(-_log_odds(rates, share))), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def score_quality(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Measures, votes and verdict of every document.

    Needs ``doc_id`` and ``text``. Returns ``doc_id``, the measures, one
    ``vote_<rule>`` per rule, ``quality`` (probability of a good document),
    ``base_failed`` (too few words, or too many in repeated windows) and
    ``kept``. Null, empty and blank texts have no words and so fail. Rows with
    null or repeated ids are judged one by one.
    """
    voted = _voted(saved(_measured(documents, "doc_id")))
    return _judged(voted, *estimate_rules(voted.where("n_words > 0")), min_words, max_repeat_percent)


def drop_poor_documents(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Documents that ``score_quality`` would keep, with all their columns.

    Measuring is the costly part, so each row is written once with its measures.
    The estimates and the verdict read that table; no text is shuffled.
    """
    voted = _voted(written(_measured(documents, F.struct(*documents.columns).alias("_row"))))
    rules = estimate_rules(voted.where("n_words > 0"))
    return _judged(voted, *rules, min_words, max_repeat_percent).where("kept").select("_row.*")
