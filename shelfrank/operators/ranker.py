"""Learning-to-rank over the candidate lists with boosted trees.

The re-ranker learns the order within a customer's list: bought articles
before the others.  How many trees it keeps is decided by early stopping on a
held-out set of customers.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.operators.boosting import ORDER, Fit, Tree, best_round, bin_edges, binned, fit_boosted

# The model's features, in vector order.
RANKER_FEATURES = [
    "user_total_purchases",
    "user_unique_articles",
    "user_avg_price",
    "user_days_since_last_purchase",
    "user_favorite_product_group",
    "item_popularity_count",
    "item_avg_price",
    "item_price_volatility",
    "item_days_since_first_sale",
    "item_age_bucket_affinity",
    "als_score",
    "same_product_group_as_history",
    "price_diff_from_user_avg",
    "user_age_diff_from_item_typical_buyer",
]
CATEGORICAL = "user_favorite_product_group"
MISSING_CATEGORY = "missing"


def ranker_input(features: DataFrame) -> DataFrame:
    """Rows ordered by customer, null category named, cold flags as tinyint."""
    return (
        features.withColumn(CATEGORICAL, F.coalesce(F.col(CATEGORICAL), F.lit(MISSING_CATEGORY)))
        .withColumn("is_cold_user", F.col("is_cold_user").cast("tinyint"))
        .withColumn("is_cold_item", F.col("is_cold_item").cast("tinyint"))
        .repartitionByRange("customer_idx")
        .sortWithinPartitions("customer_idx", "article_id")
    )


class RankerModel(NamedTuple):
    """Trees over binned features; product groups are numbered in the order of ``groups``."""

    edges: list[list[float]]
    groups: list[str]
    trees: list[Tree]
    gains: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [[part.tolist() for part in tree] for tree in self.trees]
        spark.createDataFrame([(json.dumps([self.edges, self.groups, trees, self.gains]),)], "model string").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RankerModel:
        edges, groups, trees, gains = json.loads(spark.read.parquet(path).first().model)
        return cls(edges, groups, [Tree(*map(np.array, tree)) for tree in trees], gains)


def _group_name() -> Column:
    return F.coalesce(F.col(CATEGORICAL), F.lit(MISSING_CATEGORY))


def _inputs(groups: list[str]) -> Column:
    """The features as an array of doubles, null where a value is missing."""
    number = F.array_position(F.array(*map(F.lit, groups)), _group_name())
    return F.array(*[(number if name == CATEGORICAL else F.col(name)).cast("double") for name in RANKER_FEATURES])


def fit_rankers(
    train_rows: DataFrame,
    stop_rows: DataFrame,
    rates: Sequence[float],
    max_rounds: int,
    depth: int,
    patience: int | None = 50,
    objective: str = ORDER,
) -> list[tuple[RankerModel, Fit]]:
    """Fit one model per learning rate in common passes over the rows; ``stop_rows`` decide the number of rounds.

    Each comes with its whole fit, later rounds included.  There are few
    product groups; they are numbered by the share of bought articles.
    """
    shares = train_rows.groupBy(_group_name().alias("name")).agg(F.avg("label").alias("share")).orderBy("share", "name").collect()
    groups = [row.name for row in shares]
    keyed = [rows.select(F.col("customer_idx").alias("group"), "label", _inputs(groups).alias("x")) for rows in (train_rows, stop_rows)]
    columns = [F.col("x")[k].alias(name) for k, name in enumerate(RANKER_FEATURES)]
    edges = bin_edges(keyed[0].select(*columns), RANKER_FEATURES)
    fits = fit_boosted(*keyed, edges, rates, depth, max_rounds, patience, objective)
    models = []
    for fit in fits:
        best, _ = best_round(fit.losses, patience or max_rounds)
        models.append((RankerModel(edges, groups, fit.trees[:best], np.sum(fit.gains[:best], axis=0).tolist()), fit))
    return models


def score_rows(model: RankerModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's ``score``, higher for articles more likely bought."""

    @F.arrow_udf(T.DoubleType())
    def score(x: pa.Array) -> pa.Array:
        bins = binned(x, model.edges)
        return pa.array(sum((tree.values[tree.leaves(bins)] for tree in model.trees), np.zeros(len(bins))))

    return rows.select("*", score(_inputs(model.groups)).alias("score"))


def rank_by_score(scored: DataFrame) -> DataFrame:
    """(customer_idx, rank, article_id, score): score descending, ties by candidate_rank."""
    order = Window.partitionBy("customer_idx").orderBy(
        F.col("score").desc_nulls_last(), F.col("candidate_rank").asc(), F.col("article_id").asc()
    )
    return scored.select(
        "customer_idx",
        F.row_number().over(order).cast("int").alias("rank"),
        "article_id",
        F.col("score").cast("double").alias("score"),
    )


def feature_importance(model: RankerModel, spark: SparkSession) -> DataFrame:
    """(feature, importance, position): each feature's share of the gain of all splits, highest first."""
    rows = [(name, value, k + 1) for k, (name, value) in enumerate(importance_rows(model))]
    return spark.createDataFrame(rows, "feature string, importance double, position int")


def importance_rows(model: RankerModel) -> list[tuple[str, float]]:
    """Features by importance, highest first, ties by name."""
    total = sum(model.gains) or 1.0
    return sorted(((name, gain / total) for name, gain in zip(RANKER_FEATURES, model.gains, strict=True)), key=lambda pair: (-pair[1], pair[0]))
