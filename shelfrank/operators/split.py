"""Date split into train / valid / test and the train-only outlier filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.params import Params

SPLITS = ("train", "valid", "test")


def split_label(params: Params) -> F.Column:
    """'train' | 'valid' | 'test' by sale day; null after the test window."""
    d = F.col("t_dat")
    return (
        F.when(d <= F.lit(params.train_end), "train")
        .when(d <= F.lit(params.valid_end), "valid")
        .when(d <= F.lit(params.test_end), "test")
    )


def label_splits(purchases: DataFrame, params: Params) -> DataFrame:
    """Clean purchases with a ``split`` column; rows after test_end dropped."""
    return purchases.withColumn("split", split_label(params)).filter(F.col("split").isNotNull())


def outlier_customers(train: DataFrame, max_transactions: int) -> DataFrame:
    """customer_idx with more than ``max_transactions`` train rows.

    The count is a partial (map-side) aggregate, so a customer holding a
    large share of all rows costs one small partial row per task.
    """
    return (
        train.filter(F.col("customer_idx").isNotNull())
        .groupBy("customer_idx")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > max_transactions)
    )


def filter_train(train: DataFrame, max_transactions: int) -> DataFrame:
    """Drop train rows with a null customer or an outlier customer."""
    outliers = outlier_customers(train, max_transactions).select("customer_idx")
    return train.filter(F.col("customer_idx").isNotNull()).join(outliers, "customer_idx", "left_anti")


def apply_split(purchases: DataFrame, params: Params) -> DataFrame:
    """Filtered train, valid and test in one table with a ``split`` column."""
    labelled = label_splits(purchases, params)
    train = filter_train(labelled.filter(F.col("split") == "train"), params.max_transactions)
    rest = labelled.filter(F.col("split") != "train")
    cols = ["t_dat", "customer_idx", "article_id", "price", "sales_channel_id", "split"]
    return train.select(*cols).unionByName(rest.select(*cols))


def window_bounds(params: Params) -> dict[str, tuple[dt.date | None, dt.date]]:
    """(exclusive lower, inclusive upper) sale-day bound of each split."""
    return {
        "train": (None, params.train_end),
        "valid": (params.train_end, params.valid_end),
        "test": (params.valid_end, params.test_end),
    }
