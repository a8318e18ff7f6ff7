"""Seeded, repeatable sampling: negatives per customer and whole customers.

Randomness is the MD5 digest of the seed and the keys (as text joined by
':'), so the same input and seed always draw the same rows, on any cluster
layout, and a recomputed task after an executor loss draws exactly what the
lost one drew.  The digest is standard, so any SQL engine can repeat a draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.positions import first_n_by


def seeded_hash(seed: int, *cols: str) -> F.Column:
    """Hex MD5 of 'seed:key1:key2...'; ordering by it is a seeded shuffle."""
    return F.md5(F.concat_ws(":", F.lit(str(int(seed))), *[F.col(c).cast("string") for c in cols]))


def positive_pairs(train: DataFrame) -> DataFrame:
    """Distinct (customer_idx, article_id) of train, label 1."""
    return (
        train.filter(F.col("customer_idx").isNotNull())
        .select("customer_idx", "article_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )


def negative_samples(
    positives: DataFrame, candidates: DataFrame, ratio: int, top_k: int, seed: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Per customer with positives: min(pool, max(ratio*n_pos, top_k-n_pos)) unbought candidates.

    The pool of a customer is its distinct candidates minus its positives;
    the draw keeps the rows with the smallest seeded hash.  The per-customer
    window only ever holds that customer's candidate list, which the
    candidate generator bounds.  ``keep`` names candidate columns to carry along.

    Each customer's positives join as one row, so every step goes by customer
    and the candidates are shuffled once.
    """
    bought = positives.groupBy("customer_idx").agg(F.count(F.lit(1)).alias("_n_pos"), F.collect_set("article_id").alias("_bought"))
    pool = (
        candidates.select("customer_idx", "article_id", *keep)
        .join(bought, "customer_idx")
        .filter(~F.coalesce(F.array_contains("_bought", F.col("article_id")), F.lit(False)))
        .drop("_bought")
        .dropDuplicates(["customer_idx", "article_id"])
    )
    need = F.greatest(F.lit(ratio) * F.col("_n_pos"), F.greatest(F.lit(top_k) - F.col("_n_pos"), F.lit(0)))
    order = Window.partitionBy("customer_idx").orderBy(seeded_hash(seed, "customer_idx", "article_id"), "article_id")
    return (
        pool.withColumn("_draw", F.row_number().over(order))
        .filter(F.col("_draw") <= need)
        .select("customer_idx", "article_id", F.lit(0).alias("label"), *keep)
    )


def users_without_candidates(positives: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        positives.select("customer_idx")
        .distinct()
        .join(candidates.select("customer_idx").distinct(), "customer_idx", "left_anti")
    )


def sample_customers(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Exactly max(1, floor(n * fraction)) distinct customer_idx, drawn by seeded hash."""
    users = table.select("customer_idx").distinct().withColumn("_h", seeded_hash(seed, "customer_idx"))
    n = users.count()
    m = max(1, int(n * fraction))
    return first_n_by(users, ["_h", "customer_idx"], m).select("customer_idx")


def sample_by_user(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Every row of the sampled customers, and no other row."""
    return table.join(sample_customers(table, fraction, seed), "customer_idx", "left_semi")


def sample_pairs(pairs: DataFrame, n: int, seed: int) -> DataFrame:
    """min(n, rows) rows of distinct ``pairs``, drawn without replacement by seeded hash."""
    hashed = pairs.withColumn("_h", seeded_hash(seed, "customer_idx", "article_id"))
    return hashed.orderBy("_h", "customer_idx", "article_id").limit(n).drop("_h")
