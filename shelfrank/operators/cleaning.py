"""Typing and key replacement of the raw tables.

The 64-character hex customer id is replaced everywhere by a dense integer
``customer_idx`` (0-based position of the id in byte order).  Integer keys
make every later join and shuffle cheaper and are what the factor model needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.positions import dense_index

SALE_DAY_FORMAT = "yyyy-MM-dd"


def customer_id_mapping(customers: DataFrame) -> DataFrame:
    """(customer_id, customer_idx) for every distinct id of the register."""
    return dense_index(customers.select("customer_id"), ["customer_id"], "customer_idx")


def parse_sale_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``; a non-null text that does not parse fails the job."""
    parsed = F.try_to_date(text, SALE_DAY_FORMAT)
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable sale day: "), text)).cast("date"))
    )


def clean_purchases(purchases: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per raw purchase row: parsed day, dense customer index.

    The join is a left join, so rows of unknown customers are kept with a
    null index; a very active customer makes one join key hot, which the
    adaptive skew-join handling splits.
    """
    return with_customer_index(purchases.withColumn("t_dat", parse_sale_day(F.col("t_dat"))), mapping)


def with_customer_index(purchases: DataFrame, mapping: DataFrame) -> DataFrame:
    """Purchases of parsed days with the customer's index in place of the id."""
    return purchases.join(mapping, "customer_id", "left").select(
        "t_dat",
        F.col("customer_idx").cast("long").alias("customer_idx"),
        F.col("article_id").cast("int").alias("article_id"),
        F.col("price").cast("float").alias("price"),
        F.col("sales_channel_id").cast("tinyint").alias("sales_channel_id"),
    )


def clean_customers(customers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Customer register keyed by ``customer_idx`` with typed flags and age."""
    return customers.join(mapping, "customer_id", "left").select(
        F.col("customer_idx").cast("long").alias("customer_idx"),
        F.coalesce(F.col("FN") == F.lit(1.0), F.lit(False)).alias("FN"),
        F.coalesce(F.col("Active") == F.lit(1.0), F.lit(False)).alias("Active"),
        F.col("club_member_status"),
        F.col("fashion_news_frequency"),
        F.col("age").cast("tinyint").alias("age"),
        F.col("postal_code"),
    )


def unmapped_key_counts(purchases: DataFrame, customers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows per table whose customer_id has no index (exact text match)."""

    def count(df: DataFrame, name: str) -> DataFrame:
        known = mapping.select("customer_id", F.lit(True).alias("_known"))
        return (
            df.select("customer_id")
            .join(known, "customer_id", "left")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("_known").isNull(), 1)).alias("n_unmapped"),
            )
            .select(F.lit(name).alias("table"), "n_rows", "n_unmapped")
        )

    return count(purchases, "purchases").unionByName(count(customers, "customers"))
