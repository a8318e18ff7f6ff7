"""Decide by weak supervision which documents are worth keeping.

Simple rules look at a text and vote good, vote bad, or abstain.  None is
trusted beforehand: expectation-maximisation estimates from the votes alone
how often good and bad documents cast each vote, and a document's posterior
probability of being good replaces the demand that it pass every rule.  Bad
documents come in kinds that have little in common, such as shouting and lists
of symbols, so the model has one class of good documents and one class of bad
ones per rule.

All measures are built-in expressions over the whole text.  The model needs
only the number of documents per combination of votes, which is bounded by the
rules and not by the corpus.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.staging import written
from shelfrank.llm.words import WHITE_SPACE, split_words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
ROUNDS = 100
GOOD, BAD, ABSTAIN = 1, -1, 0

#: Rule name: (measure, votes good up to, votes bad from).  Between the two it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.05, 0.3),
    "capitals": ("n_capitals / word_chars", 0.15, 0.5),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.3),
    "repeated_windows": ("n_repeat_words / n_words", 0.05, 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.4),
    "long_words": ("word_chars / n_words", 9.0, 14.0),
    "broken_lines": ("n_lines / n_words", 0.25, 0.6),
}


def _count(text: Column, pattern: str) -> Column:
    """Code points of ``text`` that match a one-character pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern + "+", ""))).cast("long")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measures.

    n_words, word_chars (code points in words), n_symbols (of #*$%&|<>),
    n_lines (with a word), n_dup_lines (equal to an earlier one),
    n_repeat_words (in five-word windows that occur twice or more),
    n_capitals, n_exclamations.  All are 0 for null.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rest = [c for c in docs.columns if c != text_col]
    window = F.expr(f"transform(sequence(0, size(_words) - {WINDOW}), i -> xxhash64({', '.join(f'_words[i + {k}]' for k in range(WINDOW))}))")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    counted = docs.select(
        *rest,
        (F.length(text) - _count(text, r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        _count(text, r"[#*$%&|<>]").alias("n_symbols"),
        _count(text, r"\p{Lu}").alias("n_capitals"),
        _count(text, "!").alias("n_exclamations"),
        lines.alias("_lines"),
        split_words(text).alias("_words"),
    )
    hashed = counted.select(
        *[c for c in counted.columns if c not in ("_lines", "_words")],
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    # Sorted with their places, equal windows are neighbours.
    sort = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = hashed.withColumn("_placed", F.when(repeats, sort)).drop("_windows")
    beside = lambda i: F.get(F.col("_placed"), i)["h"]
    again = F.filter("_placed", lambda x, i: F.coalesce(x["h"] == beside(i - 1), F.lit(False)) | F.coalesce(x["h"] == beside(i + 1), F.lit(False)))
    found = placed.withColumn("_at", F.array_sort(F.transform(again, lambda x: x["i"]))).drop("_placed")
    # A repeated window covers WINDOW words, or fewer if the next one begins earlier.
    covered = F.transform("_at", lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_at"), j + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, n: s + n)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_at")


def vote(rule: str) -> Column:
    measure, good, bad = RULES[rule]
    top, bottom = measure.split(" / ")
    value = F.try_divide(F.col(top), F.col(bottom))
    return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)


def fit_votes(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over (votes, number of documents).

    Returns the probability that a document with these votes is good.  Class 0
    is the good one; class r + 1 starts with the documents that rule r calls
    bad.  Within a class the votes are independent, and abstaining says nothing.
    Votes alone can't tell a rare fault from a rule that errs now and then, so
    the good class starts with half as many good votes again as there are
    documents: a bad vote is a fault unless the model finds it common.
    """
    if not patterns:
        return {}
    votes = np.array([v for v, _ in patterns])
    n = np.array([n for _, n in patterns], float)
    bad = (votes == BAD).astype(float)
    faults = bad.sum(axis=1, keepdims=True)
    belongs = np.hstack([np.where(faults > 0, 0.05, 0.999), np.where(faults > 0, 0.95 * bad / np.maximum(faults, 1), 0.001 / votes.shape[1])])
    before = {GOOD: np.zeros(belongs.shape[1]), BAD: 0.0}
    before[GOOD][0] = n.sum() / 2
    for _ in range(ROUNDS):
        weight = belongs * n[:, None]
        size = weight.sum(axis=0)
        score = np.tile(np.log(size + 0.1), (len(n), 1))
        voted = (votes != ABSTAIN).astype(float).T @ weight
        for value in (GOOD, BAD):
            cast = (votes == value).astype(float)
            score += cast @ np.log((cast.T @ weight + before[value] + 0.01) / (voted + before[GOOD] + 0.02))
        new = np.exp(score - score.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        moved, belongs = np.abs(new - belongs).max(initial=0.0), new
        if moved < 1e-6:
            break
    return {v: float(p) for (v, _), p in zip(patterns, belongs[:, 0], strict=True)}


def rate_documents(docs: DataFrame, text_col: str = "text", least_probability: float = 0.5) -> DataFrame:
    """Measures, base_failed, quality (posterior probability of being good) and kept per document.

    The text column is replaced by its measures; other columns pass through,
    except those named like a measure, which are replaced.  A text of fewer
    than MIN_WORDS words, or with more than MAX_REPEATED_PERCENT percent of
    its words in repeated windows, fails the base test and is never kept; it
    still votes.  Null and empty texts fail it.  Repeated rows are rated alike.
    """
    own = {"word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_words", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept"}
    measured = written(text_measures(docs.drop(*own - {text_col}), text_col), "measures")
    votes = F.array(*[vote(rule) for rule in RULES])
    counts = measured.groupBy(votes.alias("votes")).agg(F.count(F.lit(1)).alias("n")).collect()  # at most 3 ** len(RULES) rows
    good = fit_votes([(tuple(row.votes), row.n) for row in counts])
    by_number = np.array([good.get(cast, 0.0) for cast in itertools.product((-1, 0, 1), repeat=len(RULES))])
    number = F.aggregate("_votes", F.lit(0), lambda so_far, cast: so_far * 3 + cast + 1)
    quality = F.get(F.lit(by_number), number)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.withColumn("_votes", votes)
        .withColumn("base_failed", failed)
        .withColumn("quality", quality)
        .drop("_votes")
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_probability))
    )
