"""Document filtering by rules that vote, weighed by how accurate they turn out to be.

Each rule votes good, bad or abstains, and every kind of defect is seen by several
rules.  Expectation-maximisation estimates from their agreement alone how often
each rule votes what on good and on bad documents, false alarms included; the
posterior probability of "good" then decides, not one failed rule.
Counting and voting are Spark SQL functions throughout.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import text_or_empty

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stops", "n_bars",
          "n_symbol_runs", "n_breaks")
WHITE = "[\\x20\\x09-\\x0D]+"
# Latin, Devanagari, Arabic, Urdu and Ethiopic marks before white space; Chinese and Japanese ones anywhere.
STOPS = "[.?!।॥؟۔።]+(?:[\\x20\\x09-\\x0D]|$)|[。！？]+"


def count_signals(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read; a null text has no words.

    A word belongs to a repeated window if the three words from some place on,
    itself included, occur at two places of the text.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit("[^\\x20\\x09-\\x0D]")))
    split = docs.withColumns({
        "_words": F.array_remove(F.split(text, WHITE), ""), "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("\\p{Lu}")).cast("long"),
        "n_stops": F.regexp_count(text, F.lit(STOPS)).cast("long"),
        "n_bars": F.regexp_count(text, F.lit("\\|")).cast("long"),
        "n_symbol_runs": F.regexp_count(text, F.lit("[#*$%&|<>]+")).cast("long"),
        "n_breaks": F.regexp_count(text, F.lit("[^\\p{L}\\p{M}\\s]+")).cast("long")})
    # Neighbours are paired by shifted copies, so every step stays linear in the length of the text.
    windows = F.greatest(F.size("_words") - 2, F.lit(0))
    pairs = F.zip_with(F.slice("_words", 1, windows), F.slice("_words", 2, windows), lambda a, b: F.xxhash64(a, b))
    hashes = F.zip_with(pairs, F.slice("_words", 3, windows), lambda pair, c: F.xxhash64(pair, c))
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "_hashes": hashes})
    placed = F.transform("_hashes", lambda h, at: F.struct(h.alias("h"), at.alias("at")))
    ordered = hashed.withColumn("_order", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(placed)))
    twice = F.zip_with("_order", F.slice("_order", 2, F.greatest(F.size("_order") - 1, F.lit(0))),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    starts = F.array_distinct(F.flatten(F.filter(twice, lambda both: both.isNotNull())))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2))))
    counted = ordered.withColumn("n_repeat_words", F.when(F.col("_order").isNull(), 0).otherwise(F.size(covered)).cast("long"))
    return counted.drop("_words", "_lines", "_hashes", "_order")


def votes() -> dict[str, Column]:
    """Per rule +1 (good), -1 (bad) or 0 (abstains); shares of characters also suit scripts without spaces."""

    def rule(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    length = F.col("word_chars") / words
    return {
        "few_symbols": rule(F.col("n_symbols") > 0.1 * chars, F.col("n_symbols") < 0.02 * chars),
        "few_marked_words": rule(F.col("n_symbol_runs") > 0.25 * words, F.col("n_symbol_runs") < 0.05 * words),
        "plain_words": rule(F.col("n_breaks") > 0.1 * chars, F.col("n_breaks") < 0.07 * chars),
        "few_capitals": rule(F.col("n_capitals") > 0.3 * chars, F.col("n_capitals") < 0.12 * chars),
        "few_bars": rule(F.col("n_bars") > 0.2 * words, F.col("n_bars") < 0.02 * words),
        "sentences": rule((F.col("n_stops") > 0.1 * chars) | (F.col("n_stops") < 0.004 * words),
                          F.col("n_stops").between(0.01 * words, 0.08 * chars)),
        "new_words": rule(F.col("n_repeat_words") > 0.3 * words, F.col("n_repeat_words") < 0.1 * words),
        "new_lines": rule(F.col("n_dup_lines") > 0.1 * words, F.col("n_dup_lines") == 0),
        "word_length": rule((length < 2.5) | (length > 14), length.between(3, 10)),
    }


def estimate_accuracies(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict:
    """Per rule how likely each vote is on bad and on good documents, and the share of good documents.

    Starts from "bad if two rules say so" and lets the data correct that.
    ``patterns`` counts the documents per combination of votes, at most three to
    the power of the rules.  Abstaining is no evidence, and a vote never counts
    against what it says.
    """
    total = sum(patterns.values())
    good = {p: 0.99 if min(p) >= 0 else 0.9 if p.count(-1) < 2 else 0.1 for p in patterns}
    model = {"good": 0.5, "shares": []}
    for _ in range(rounds if total else 0):
        mass = sum(n * good[p] for p, n in patterns.items())
        shares = []
        for rule in range(len(next(iter(patterns)))):
            seen = {vote: [0.5, 0.5] for vote in (-1, 0, 1)}
            for p, n in patterns.items():
                seen[p[rule]][0] += n * (1 - good[p])
                seen[p[rule]][1] += n * good[p]
            share = {v: (b / (total - mass + 1.5), g / (mass + 1.5)) for v, (b, g) in seen.items()}
            shares.append({-1: (max(share[-1]), share[-1][1]), 0: (1.0, 1.0), 1: (min(share[1]), share[1][1])})
        model = {"good": (mass + 1) / (total + 2), "shares": shares}
        for p in patterns:
            odds = log(model["good"] / (1 - model["good"])) + sum(log(s[v][1] / s[v][0]) for s, v in zip(shares, p))
            good[p] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
    return model


def fit_rules(counted: DataFrame) -> dict:
    """Estimate the rules' accuracies over all rows of a table with the counts."""
    rules = votes()
    rows = counted.select(*[v.alias(k) for k, v in rules.items()]).groupBy(*rules).agg(F.count("*").alias("_n")).collect()
    return estimate_accuracies({tuple(r[k] for k in rules): r["_n"] for r in rows})


def quality_probability(model: dict) -> Column:
    """Posterior probability that a document is good, given all its votes."""
    odds = F.lit(log(model["good"] / (1 - model["good"])))
    for vote, shares in zip(votes().values(), model["shares"]):
        weight = {v: log(good / bad) for v, (bad, good) in shares.items()}
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return 1 / (1 + F.exp(-odds))


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` (0 to 1) and ``kept`` to a stored table with the counts.

    Documents under 50 words or with more than half of their words in repeated
    windows fail outright; the rules are weighed on the others.  Repeated rows
    each count and each get a verdict; an empty table stays empty.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    model = fit_rules(counted.where(~failed))
    return counted.withColumns({"base_failed": failed, "quality": quality_probability(model)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
