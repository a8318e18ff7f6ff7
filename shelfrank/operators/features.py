"""User, item and pair features for the re-ranker.

All features come from filtered train.  Tables keyed by article are bounded
by the catalogue; combined into one article table they join by broadcast
after the caller has checked its row count, and through a shuffle beyond
that bound.  Tables keyed by customer are combined into one customer table
joined through a shuffle on customer_idx.  Missing features stay null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = [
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
    "age",
    "product_group_name",
    "als_score",
    "same_product_group_as_history",
    "price_diff_from_user_avg",
    "user_age_diff_from_item_typical_buyer",
    "is_cold_user",
    "is_cold_item",
]


def user_features(train: DataFrame, train_end: dt.date) -> DataFrame:
    """Rows, distinct articles, mean price and days since last purchase per customer."""
    return (
        train.filter(F.col("customer_idx").isNotNull())
        .groupBy("customer_idx")
        .agg(
            F.count(F.lit(1)).alias("user_total_purchases"),
            F.count_distinct("article_id").alias("user_unique_articles"),
            F.avg("price").alias("user_avg_price"),
            F.max("t_dat").alias("_last"),
        )
        .select(
            "customer_idx",
            "user_total_purchases",
            "user_unique_articles",
            "user_avg_price",
            F.datediff(F.lit(train_end), F.col("_last")).cast("int").alias("user_days_since_last_purchase"),
        )
    )


def user_favorite_group(train: DataFrame, articles: DataFrame) -> DataFrame:
    """Most bought product group per customer; null is a group, ties by name, null last.

    Counted per (customer, group) first, then one ``min`` over a struct that
    orders by count descending, non-null first and name ascending: two
    partial aggregates, no per-customer sort.
    """
    groups = articles.select("article_id", "product_group_name")
    counted = (
        train.filter(F.col("customer_idx").isNotNull())
        .select("customer_idx", "article_id")
        .join(groups, "article_id", "left")
        .groupBy("customer_idx", "product_group_name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counted.groupBy("customer_idx").agg(
        F.min(
            F.struct(
                (-F.col("_n")).alias("neg"),
                F.col("product_group_name").isNull().alias("is_null"),
                F.col("product_group_name").alias("g"),
            )
        ).alias("_best")
    )
    return best.select("customer_idx", F.col("_best.g").alias("user_favorite_product_group"))


def item_features(train: DataFrame, train_end: dt.date) -> DataFrame:
    """Distinct buyers, mean and sample std of price, days since first sale per article."""
    return (
        train.groupBy("article_id")
        .agg(
            F.count_distinct("customer_idx").alias("item_popularity_count"),
            F.avg("price").alias("item_avg_price"),
            F.stddev_samp("price").alias("item_price_volatility"),
            F.min("t_dat").alias("_first"),
        )
        .select(
            "article_id",
            "item_popularity_count",
            "item_avg_price",
            "item_price_volatility",
            F.datediff(F.lit(train_end), F.col("_first")).cast("int").alias("item_days_since_first_sale"),
        )
    )


def item_age_affinity(train: DataFrame, customers: DataFrame) -> DataFrame:
    """Row-weighted median buyer age per article; null ages left out.

    ``median`` keeps a value-to-count map per group and merges partial maps,
    so its state is bounded by the number of distinct ages.
    """
    ages = customers.select("customer_idx", "age")
    return (
        train.select("customer_idx", "article_id")
        .join(ages, "customer_idx", "left")
        .groupBy("article_id")
        .agg(F.median("age").cast("double").alias("item_age_bucket_affinity"))
    )


def customer_table(user_feats: DataFrame, favorite: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer that has features or an age: the customer side of every pair."""
    return (
        user_feats.join(favorite, "customer_idx", "full")
        .join(customers.select("customer_idx", "age"), "customer_idx", "full")
    )


def article_table(item_feats: DataFrame, age_affinity: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per article with features or catalogue entry: the article side of every pair."""
    return (
        item_feats.join(age_affinity, "article_id", "full")
        .join(articles.select("article_id", "product_group_name"), "article_id", "full")
    )


# Largest article table sent to every task instead of shuffling the pairs.
BROADCAST_ARTICLE_ROWS = 2_000_000


def attach_pair_features(
    pairs: DataFrame, customer_side: DataFrame, article_side: DataFrame, broadcast_articles: bool = False
) -> DataFrame:
    """Left-join customer and article features to pairs and derive the pair columns.

    With ``broadcast_articles`` (the caller has checked the article table's
    size) the pairs never move for the article join, so a best-selling
    article cannot make one shuffle partition hot; the customer join is a
    shuffle on customer_idx, whose groups are bounded candidate lists.  It
    comes first, so that only the pairs are shuffled and not their features.
    """
    if broadcast_articles:
        by_customer = pairs.repartition("customer_idx").join(customer_side, "customer_idx", "left")
        joined = by_customer.join(F.broadcast(article_side), "article_id", "left")
    else:
        joined = pairs.join(article_side, "article_id", "left").join(customer_side, "customer_idx", "left")
    return (
        joined.withColumn(
            "same_product_group_as_history",
            F.col("product_group_name") == F.col("user_favorite_product_group"),
        )
        .withColumn("price_diff_from_user_avg", F.col("item_avg_price") - F.col("user_avg_price"))
        .withColumn(
            "user_age_diff_from_item_typical_buyer",
            F.col("age").cast("double") - F.col("item_age_bucket_affinity"),
        )
        .withColumn("is_cold_user", F.col("user_total_purchases").isNull())
        .withColumn("is_cold_item", F.col("item_popularity_count").isNull())
    )


def pair_feature_columns(first: list[str], has_label: bool) -> list[str]:
    cols = list(first)
    if has_label:
        cols.append("label")
    return cols + FEATURE_COLUMNS
