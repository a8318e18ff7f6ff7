"""Offline ranking metrics: Recall@K and NDCG@K with binary gain.

Lists are long-form ``(customer_idx, rank, article_id)`` with rank from 1;
ground truth is distinct ``(customer_idx, article_id)``.  Everything is a
join and an aggregate: no list is gathered per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.frames import with_row


def ground_truth(split_rows: DataFrame) -> DataFrame:
    """Distinct (customer_idx, article_id) bought in a window; null customers left out."""
    return split_rows.filter(F.col("customer_idx").isNotNull()).select("customer_idx", "article_id").distinct()


def _gain(rank: F.Column) -> F.Column:
    return F.lit(1.0) / F.log2(rank.cast("double") + F.lit(1.0))


def ideal_dcg_table(spark: SparkSession, max_k: int) -> DataFrame:
    """(m, idcg): sum of 1/log2(r+1) for r = 1..m, for m up to ``max_k``."""
    r = spark.range(1, max_k + 1).select(F.col("id").alias("m"))
    return r.select(
        "m", F.sum(_gain(F.col("m"))).over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)).alias("idcg")
    )


def per_user_metrics(predictions: DataFrame, truth: DataFrame, ks: Sequence[int]) -> DataFrame:
    """(customer_idx, k, hits, n_relevant, recall, dcg, idcg, ndcg).

    One row per K for each ground-truth customer that has at least one
    prediction row.  hits counts distinct relevant articles among ranks <= K;
    dcg sums 1/log2(rank+1) over relevant rows with rank <= K.
    """
    users = _relevant(truth).join(predictions.select("customer_idx").distinct(), "customer_idx", "left_semi")
    matched = (
        predictions.filter(F.col("rank") <= max(ks))
        .select("customer_idx", "rank", "article_id")
        .join(truth, ["customer_idx", "article_id"])
    )
    return _metrics_of_matches(users, matched, ks)


def shared_list_metrics(listed: DataFrame, truth: DataFrame, ks: Sequence[int]) -> DataFrame:
    """``per_user_metrics`` where every customer gets the same list (rank, article_id).

    The list's first max(ks) rows are broadcast to the ground truth, so no
    list is written per customer.  An empty list predicts for nobody.
    """
    top = listed.filter(F.col("rank") <= max(ks)).select("rank", "article_id")
    users = with_row(_relevant(truth), listed.select(F.lit(1).alias("_listed")).limit(1)).drop("_listed")
    return _metrics_of_matches(users, truth.join(F.broadcast(top), "article_id"), ks)


def _relevant(truth: DataFrame) -> DataFrame:
    return truth.groupBy("customer_idx").agg(F.count(F.lit(1)).alias("n_relevant"))


def _metrics_of_matches(users: DataFrame, matched: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Metrics of ``users`` from the list rows (customer_idx, rank, article_id) that hit."""
    ks = sorted(set(int(k) for k in ks))
    max_k = ks[-1]
    spark = users.sparkSession
    per_item = matched.groupBy("customer_idx", "article_id").agg(
        F.min("rank").alias("_first"),
        *[F.sum(F.when(F.col("rank") <= k, _gain(F.col("rank")))).alias(f"_dcg{k}") for k in ks],
    )
    per_user = per_item.groupBy("customer_idx").agg(
        *[F.count(F.when(F.col("_first") <= k, 1)).alias(f"_hits{k}") for k in ks],
        *[F.sum(f"_dcg{k}").alias(f"_dcg{k}") for k in ks],
    )
    by_k = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    F.coalesce(F.col(f"_hits{k}"), F.lit(0)).cast("long").alias("hits"),
                    F.coalesce(F.col(f"_dcg{k}"), F.lit(0.0)).alias("dcg"),
                )
                for k in ks
            ]
        )
    )
    long = users.join(per_user, "customer_idx", "left").select("customer_idx", "n_relevant", by_k.alias("_m"))
    long = long.select("customer_idx", "n_relevant", "_m.k", "_m.hits", "_m.dcg").withColumn(
        "m", F.least(F.col("n_relevant"), F.col("k").cast("long"))
    )
    ideal = F.broadcast(ideal_dcg_table(spark, max_k))
    return long.join(ideal, "m").select(
        "customer_idx",
        F.col("k").cast("int").alias("k"),
        "hits",
        "n_relevant",
        (F.col("hits") / F.col("n_relevant")).alias("recall"),
        "dcg",
        "idcg",
        (F.col("dcg") / F.col("idcg")).alias("ndcg"),
    )


def summarize(
    per_user: DataFrame,
    ks: Sequence[int],
    group_cols: Sequence[str] = (),
    group_values: Sequence[tuple] = ((),),
) -> DataFrame:
    """Mean recall and ndcg per K (and group); 0.0 and n_users 0 when empty.

    ``group_values`` lists the groups that must appear even without users.
    """
    spark = per_user.sparkSession
    ks = sorted(set(int(k) for k in ks))
    rows = [(*g, k) for g in group_values for k in ks]
    schema = ", ".join([f"{c} string" for c in group_cols] + ["k int"])
    frame = spark.createDataFrame(rows, schema)
    agg = per_user.groupBy(*group_cols, "k").agg(
        F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg"), F.count(F.lit(1)).alias("n_users")
    )
    return frame.join(agg, [*group_cols, "k"], "left").select(
        *group_cols,
        "k",
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("ndcg", F.lit(0.0)).alias("ndcg"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


def evaluate(predictions: DataFrame, truth: DataFrame, ks: Sequence[int] = (10, 100)) -> DataFrame:
    """(k, recall, ndcg, n_users): means over ground-truth customers with predictions."""
    return summarize(per_user_metrics(predictions, truth, ks), ks).orderBy("k")


def evaluate_by_segment(
    predictions: DataFrame, truth: DataFrame, cold_users: DataFrame, k: int = 10
) -> DataFrame:
    """(segment, k, recall, ndcg, n_users) for 'cold' and 'warm', always both."""
    return summarize_segments(per_user_metrics(predictions, truth, [k]), cold_users, k)


def summarize_segments(per_user: DataFrame, cold_users: DataFrame, k: int) -> DataFrame:
    cold = cold_users.select("customer_idx").distinct().withColumn("_cold", F.lit(True))
    tagged = per_user.join(cold, "customer_idx", "left").withColumn(
        "segment", F.when(F.col("_cold"), "cold").otherwise("warm")
    )
    return summarize(tagged, [k], ["segment"], [("cold",), ("warm",)]).select("segment", "k", "recall", "ndcg", "n_users")


def missing_predictions(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Ground-truth customers without any prediction row."""
    return (
        truth.select("customer_idx")
        .distinct()
        .join(predictions.select("customer_idx").distinct(), "customer_idx", "left_anti")
    )
