"""Popularity recommender: the articles with the most distinct buyers.

The same list serves every customer; it is the fallback for customers the
factor model does not know and the baseline every other model is judged
against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def popularity_list(train: DataFrame, top_n: int) -> DataFrame:
    """(rank, article_id, n_buyers): top ``top_n`` by distinct buyers.

    Ties go to the smaller article_id.  The distinct count is planned as a
    two-level aggregate (first per article and customer, then per article),
    so a best-selling article sends partial counts, not its rows, through
    the shuffle.  Only ``top_n`` rows reach the final ordering.
    """
    counts = (
        train.filter(F.col("customer_idx").isNotNull())
        .groupBy("article_id")
        .agg(F.count_distinct("customer_idx").alias("n_buyers"))
    )
    order = [F.col("n_buyers").desc(), F.col("article_id").asc()]
    top = counts.orderBy(*order).limit(top_n)
    # At most top_n rows: numbering them in one partition is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("article_id").cast("int").alias("article_id"),
        F.col("n_buyers").cast("long").alias("n_buyers"),
    )


def lists_by_age(train: DataFrame, customers: DataFrame, width: int, top_n: int) -> DataFrame:
    """(age, rank, article_id, n_buyers): for every age the articles with most buyers at most ``width`` years apart.

    A customer has one age, so buyers are counted once per age and article and
    these counts are added up over the years of each span.
    """
    ages = customers.filter("age is not null").select("customer_idx", F.col("age").cast("int").alias("age")).distinct()
    counted = (
        train.select("customer_idx", "article_id").distinct().join(ages, "customer_idx").groupBy("age", "article_id").agg(F.count(F.lit(1)).alias("n"))
    )
    span = F.sequence(F.greatest(F.col("age") - width, F.lit(-128)), F.least(F.col("age") + width, F.lit(127)))
    summed = counted.select(F.explode(span).alias("age"), "article_id", "n").groupBy("age", "article_id").agg(F.sum("n").alias("n_buyers"))
    order = Window.partitionBy("age").orderBy(F.desc("n_buyers"), "article_id")
    ranked = summed.join(ages.select("age").distinct(), "age").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top_n).select(F.col("age").cast("tinyint").alias("age"), "rank", "article_id", "n_buyers")


def cut_list(ranked: DataFrame, k: int | None) -> DataFrame:
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def list_as_row(ranked: DataFrame) -> DataFrame:
    """The whole (bounded) list folded into one row: items array<struct<rank, article_id>>."""
    return ranked.agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("article_id")))).alias("_items")
    ).withColumn("_one", F.lit(1))


def same_list_for_users(users: DataFrame, ranked: DataFrame, k: int | None = None) -> DataFrame:
    """(customer_idx, rank, article_id): every distinct customer gets the list.

    The list side is a single row of at most ``top_n`` entries, broadcast to
    the customers and exploded there; the output size is customers x list.
    """
    distinct_users = users.select("customer_idx").distinct().withColumn("_one", F.lit(1))
    return (
        distinct_users.join(F.broadcast(list_as_row(cut_list(ranked, k))), "_one")
        .select("customer_idx", F.inline("_items"))
        .select("customer_idx", "rank", "article_id")
    )


class PopularityRecommender:
    """Fit once on train, then ask for the first k articles."""

    def __init__(self, top_n: int = 100):
        self.top_n = top_n
        self._ranked: DataFrame | None = None

    def fit(self, train: DataFrame) -> PopularityRecommender:
        self._ranked = popularity_list(train, self.top_n)
        return self

    def use(self, ranked: DataFrame) -> PopularityRecommender:
        """Adopt an already computed list (rank, article_id, n_buyers)."""
        self._ranked = ranked
        return self

    @property
    def ranked(self) -> DataFrame:
        if self._ranked is None:
            raise RuntimeError("the popularity list does not exist yet: call fit() first")
        return self._ranked

    def recommend(self, k: int | None = None) -> DataFrame:
        return cut_list(self.ranked, k)

    def recommend_for_users(self, users: DataFrame, k: int | None = None) -> DataFrame:
        return same_list_for_users(users, self.ranked, k)
