"""Text quality from rules that vote, weighted by how reliable the votes turn out to be.

Each rule looks at one signal of a text and votes good or bad, or abstains where the signal
says little.  No labels are needed: expectation-maximisation over the counts of vote patterns
estimates how often each rule votes which way on good and on bad texts.  A text's verdict is
its posterior probability of being good, so one doubtful vote does not throw a text out and
several weak ones can.

Everything that touches texts is a built-in column expression.  The estimation itself works
on at most 3 ** len(RULES) pattern counts, whatever the size of the corpus.
"""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.session import Staging

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it per element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """A hash of every run of five words, in order."""
    last = F.size(words) - WINDOW
    hashed = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), hashed))


def _covered_words(hashes: Column) -> Column:
    """Words inside any window whose hash occurs at least twice.

    Windows are sorted by hash, so equal ones are neighbours; each repeated window then adds
    the words up to the next repeated window, five at most.
    """
    def repeated(ordered: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(ordered) - 1)
        same = lambda k, other: F.coalesce(F.get(ordered, k)["h"] == F.get(ordered, other)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(at, lambda k: same(k, k - 1) | same(k, k + 1)),
                                        lambda k: F.get(ordered, k)["i"]))

    def covered(places: Column) -> Column:
        step = lambda total, k: total + F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - F.get(places, k), F.lit(WINDOW)))
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), F.lit(0), step)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(ordered, repeated), covered)


def text_signals(docs: DataFrame) -> DataFrame:
    """``docs`` with the measured signals of ``text`` in one struct column, ``signals``.

    Words are runs of anything but ASCII blanks.  Columns of ``docs`` keep their values
    whatever their names.  A null text is read as an empty one.
    """
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split("_text", BLANKS), lambda w: w != "")
    parts = (docs.withColumn("_text", F.coalesce("text", F.lit("")))
             .withColumn("_words", words).withColumn("_lines", lines)
             .withColumn("_windows", _window_hashes(F.col("_words"))))
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    signals = F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.when(has_repeats, _covered_words(F.col("_windows"))), F.lit(0))
        .cast("bigint").alias("n_repeat_words"),
        F.regexp_count("_text", F.lit(r"\p{Lu}{3,}")).cast("bigint").alias("n_capital_words"),
        F.regexp_count("_text", F.lit(SYMBOLS + r"(?=[\x20\x09-\x0D]|$)")).cast("bigint").alias("n_marked_words"))
    return parts.withColumn("signals", signals).drop("_text", "_words", "_lines", "_windows")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, F.lit("b")).when(good, F.lit("g")).otherwise(F.lit("-"))


def _rules() -> list[Column]:
    s = lambda name: F.col(f"signals.{name}")
    words = F.greatest(s("n_words"), F.lit(1))
    repeats, symbols = s("n_repeat_words") / words, s("n_symbols") / F.greatest(s("word_chars"), F.lit(1))
    length, capitals = s("word_chars") / words, s("n_capital_words") / words
    copies = s("n_dup_lines") / F.greatest(s("n_lines"), F.lit(1))
    return [
        _vote(repeats > 0.15, repeats < 0.05),
        _vote(symbols > 0.05, symbols < 0.01),
        _vote((length < 2.5) | (length > 12), length.between(3, 10)),
        _vote(capitals > 0.3, capitals < 0.1),
        _vote(copies > 0.3, copies < 0.1),
        # Words that end in a symbol, or are one; prose has few in any language.
        _vote(s("n_marked_words") > 0.2 * words, s("n_marked_words") < 0.05 * words),
    ]


N_RULES = 6


def estimate_votes(patterns: dict[str, int], rounds: int = 100) -> tuple[float, list[dict[str, tuple[float, float]]]]:
    """Share of good texts, and per rule the chance of each vote on a (bad, good) text.

    ``patterns`` counts texts by their votes, one letter a rule: b(ad), g(ood), - (abstains).
    Starts from the view that any bad vote makes a text doubtful; votes are taken as
    independent given the quality.  Counts are smoothed, so nothing is ever impossible.
    """
    good = {p: 0.1 if "b" in p else 0.95 for p in patterns}
    share, chances = 0.5, []
    for _ in range(rounds):
        total = sum(patterns.values())
        weight = sum(n * good[p] for p, n in patterns.items())
        share = (weight + 1) / (total + 2)
        chances = []
        for rule in range(N_RULES):
            votes = {v: [0.1, 0.1] for v in "bg-"}
            for p, n in patterns.items():
                votes[p[rule]][0] += n * (1 - good[p])
                votes[p[rule]][1] += n * good[p]
            sums = [sum(v[k] for v in votes.values()) for k in (0, 1)]
            chances.append({v: (a / sums[0], b / sums[1]) for v, (a, b) in votes.items()})
        for p in patterns:
            bad_side = (1 - share) * prod(c[v][0] for c, v in zip(chances, p))
            good_side = share * prod(c[v][1] for c, v in zip(chances, p))
            good[p] = good_side / (good_side + bad_side)
    return share, chances


def judge_quality(spark: SparkSession, docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``signals``, ``votes``, ``base_failed``,
    the probability ``good`` and the verdict ``kept``.

    ``base_failed``: fewer than 10 words, or over 20 % of them in repeated runs of five; such
    a text is never kept.  Others are kept if they are more likely good than bad.  Null and
    empty texts have no words and fail; repeated rows are judged alike; an empty table gives
    no rows.  Texts are measured once; the measured table is written to the work folder.
    """
    measured = text_signals(docs).withColumn("votes", F.concat(*_rules()))
    kept_columns = docs.columns if columns is None else columns
    measured = Staging(spark, "quality").table(measured.select(*kept_columns, "signals", "votes"), "measured")
    patterns = {r.votes: r["count"] for r in measured.groupBy("votes").count().collect()}
    share, chances = estimate_votes(patterns)
    # Log odds of good, as one lookup a rule.
    odds = F.lit(log(share / (1 - share)))
    for i, chance in enumerate(chances):
        vote = F.substring("votes", i + 1, 1)
        odds = odds + F.when(vote == "b", log(chance["b"][1] / chance["b"][0])).when(
            vote == "g", log(chance["g"][1] / chance["g"][0])).otherwise(log(chance["-"][1] / chance["-"][0]))
    s = lambda name: F.col(f"signals.{name}")
    failed = (s("n_words") < 10) | (100 * s("n_repeat_words") > 20 * s("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5)))
