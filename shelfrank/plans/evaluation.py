"""Offline evaluation jobs: how well each recommender predicts the next weeks.

Predictions are long-form lists ``(customer_idx, rank, article_id)``; each
query here joins them with a split's ground truth and aggregates.  Model
lists come from the session's ``Pipeline``, so the factor model and the
ranker are fitted once however many reports use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.frames import with_row
from shelfrank.operators import metrics, popularity, ranker
from shelfrank.operators.boosting import LABEL, ORDER, best_round
from shelfrank.operators.ranker import rank_by_score, score_rows
from shelfrank.plans.jobs import pipeline
from shelfrank.plans.pipeline import Pipeline
from shelfrank.plans.sql_statements import with_base

SPLITS = ("valid", "test")


def _popularity_metrics(p: Pipeline, split: str, ks: Sequence[int]) -> DataFrame:
    return metrics.shared_list_metrics(p.popularity(), p.truth(split), ks)


def metrics_with_fallback(candidates: DataFrame, listed: DataFrame, truth: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Metrics per customer of the model's list, or of the popularity list for customers without one."""
    unknown = truth.join(candidates.select("customer_idx").distinct(), "customer_idx", "left_anti")
    own = metrics.per_user_metrics(candidates, truth, ks).withColumn("source", F.lit("als"))
    return own.unionByName(metrics.shared_list_metrics(listed, unknown, ks).withColumn("source", F.lit("popularity")))


def predictions_with_fallback_for(p: Pipeline, split: str, candidates: DataFrame | None = None) -> DataFrame:
    """Model list for customers with candidates, else the whole popularity list; never mixed."""
    candidates = p.candidates() if candidates is None else candidates
    users = p.truth(split).select("customer_idx").distinct()
    known = candidates.join(users, "customer_idx", "left_semi").select(
        "customer_idx", "rank", "article_id", F.lit("als").alias("source")
    )
    unknown = users.join(candidates.select("customer_idx").distinct(), "customer_idx", "left_anti")
    fallback = popularity.same_list_for_users(unknown, p.popularity()).withColumn("source", F.lit("popularity"))
    return known.unionByName(fallback)


def predictions_with_fallback(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """For every ground-truth customer of a split: model list if known to the model, else popularity."""
    return predictions_with_fallback_for(pipeline(spark, data_dir), split)


def evaluate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Recall@K and NDCG@K (K = 10, 100) of the popularity list on valid."""
    p = pipeline(spark, data_dir)
    ks = p.params.k_values
    return metrics.summarize(_popularity_metrics(p, "valid", ks), ks).orderBy("k")


_GT = "gt AS (SELECT DISTINCT customer_idx, article_id FROM {split} WHERE customer_idx IS NOT NULL)"
_POP_METRICS = """
per_user AS (
  SELECT u.customer_idx, ks.k,
         count(p.article_id) FILTER (WHERE p.rank <= ks.k) AS hits,
         coalesce(sum(1.0 / log2(p.rank + 1)) FILTER (WHERE p.rank <= ks.k), 0.0) AS dcg,
         u.n_rel
  FROM (SELECT customer_idx, count(*) AS n_rel FROM gt GROUP BY customer_idx) u
  CROSS JOIN (SELECT unnest([10, 100]) AS k) ks
  LEFT JOIN (SELECT g.customer_idx, pop.rank, g.article_id FROM gt g JOIN popularity pop USING (article_id)) p
    ON p.customer_idx = u.customer_idx
  GROUP BY u.customer_idx, ks.k, u.n_rel
),
ideal AS (
  SELECT r AS m, sum(1.0 / log2(r + 1)) OVER (ORDER BY r) AS idcg
  FROM (SELECT unnest(range(1, 101)) AS r)
)
"""


def _popularity_metric_sql(split: str) -> str:
    return (
        "SELECT * FROM (WITH "
        + _GT.format(split=split)
        + ","
        + _POP_METRICS
        + """
SELECT CAST(pu.k AS INTEGER) AS k, avg(pu.hits / pu.n_rel) AS recall, avg(pu.dcg / i.idcg) AS ndcg, count(*) AS n_users
FROM per_user pu JOIN ideal i ON i.m = least(pu.n_rel, pu.k)
GROUP BY pu.k)"""
    )


EVALUATE_METRICS_SQL = with_base(_popularity_metric_sql("valid"))


def popularity_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity list Recall@K and NDCG@K on valid and test, K = 10, 100."""
    p = pipeline(spark, data_dir)
    parts = [
        metrics.summarize(_popularity_metrics(p, s, p.params.k_values), p.params.k_values).select(
            F.lit(s).alias("split"), "k", "recall", "ndcg", "n_users"
        )
        for s in SPLITS
    ]
    return parts[0].unionByName(parts[1])


POPULARITY_EVAL_JOB_SQL = with_base(
    "SELECT 'valid' AS split, * FROM ("
    + _popularity_metric_sql("valid")
    + ") UNION ALL SELECT 'test' AS split, * FROM ("
    + _popularity_metric_sql("test")
    + ")"
)


def als_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model lists with popularity fallback, Recall@K and NDCG@K on valid and test."""
    p = pipeline(spark, data_dir)
    ks = p.params.k_values
    parts = []
    for s in SPLITS:
        per_user = metrics_with_fallback(p.candidates(), p.popularity(), p.truth(s), ks)
        fallback = (F.col("source") == "popularity") & (F.col("k") == max(ks))
        n_fallback = per_user.agg(F.count_if(fallback).alias("n_fallback"))
        parts.append(
            with_row(metrics.summarize(per_user, ks), n_fallback).select(
                F.lit(s).alias("split"), "k", "recall", "ndcg", "n_users", "n_fallback"
            )
        )
    return parts[0].unionByName(parts[1])


def cold_users(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """Valid customers without a filtered-train row, with the cold share of the split."""
    p = pipeline(spark, data_dir)
    cold = p.cold_customers(split)
    n_cold = cold.agg(F.count(F.lit(1)).alias("_cold"))
    n_all = p.eval_customers(split).agg(F.count(F.lit(1)).alias("_total"))
    share = n_cold.withColumn("_one", F.lit(1)).join(n_all.withColumn("_one", F.lit(1)), "_one").select(
        "_one", F.try_divide("_cold", "_total").alias("cold_share")
    )
    return cold.withColumn("_one", F.lit(1)).join(F.broadcast(share), "_one").select("customer_idx", "cold_share")


COLD_USERS_SQL = with_base(
    """
SELECT customer_idx, count(*) OVER () / (SELECT count(DISTINCT customer_idx) FROM valid) AS cold_share
FROM (SELECT DISTINCT customer_idx FROM valid WHERE customer_idx IS NOT NULL
      AND customer_idx NOT IN (SELECT customer_idx FROM train))
"""
)


def evaluate_by_segment(spark: SparkSession, data_dir: str, split: str = "valid", k: int = 10) -> DataFrame:
    """Popularity Recall@K and NDCG@K for cold and warm customers of a split."""
    p = pipeline(spark, data_dir)
    return metrics.summarize_segments(_popularity_metrics(p, split, [k]), p.cold_customers(split), k)


EVALUATE_BY_SEGMENT_SQL = with_base(
    "SELECT * FROM (WITH "
    + _GT.format(split="valid")
    + ","
    + _POP_METRICS
    + """,
seg AS (SELECT unnest(['cold', 'warm']) AS segment),
tagged AS (
  SELECT CASE WHEN customer_idx IN (SELECT customer_idx FROM train) THEN 'warm' ELSE 'cold' END AS segment,
         pu.hits / pu.n_rel AS recall, pu.dcg / i.idcg AS ndcg
  FROM per_user pu JOIN ideal i ON i.m = least(pu.n_rel, pu.k) WHERE pu.k = 10
)
SELECT seg.segment, 10 AS k, coalesce(avg(t.recall), 0.0) AS recall, coalesce(avg(t.ndcg), 0.0) AS ndcg,
       count(t.recall) AS n_users
FROM seg LEFT JOIN tagged t USING (segment) GROUP BY seg.segment)"""
)


def segmented_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall@10 / NDCG@10 of cold and warm customers for popularity, model and ranker."""
    p = pipeline(spark, data_dir)
    runs = [("ranker", "valid", metrics.per_user_metrics(p.ranker_predictions("valid"), p.truth("valid"), [10]))]
    for split in SPLITS:
        runs.append(("popularity", split, _popularity_metrics(p, split, [10])))
        runs.append(("als", split, metrics_with_fallback(p.candidates(), p.popularity(), p.truth(split), [10])))
    out = None
    for model, split, per_user in runs:
        part = metrics.summarize_segments(per_user, p.cold_customers(split), 10).select(
            F.lit(model).alias("model"), F.lit(split).alias("split"), "segment", "recall", "ndcg", "n_users"
        )
        out = part if out is None else out.unionByName(part)
    return out


def rank_by_column_for(candidates: DataFrame, column: str) -> DataFrame:
    """Order each customer's candidates by ``column`` descending, nulls last, ties by candidate rank."""
    order = Window.partitionBy("customer_idx").orderBy(
        F.col(column).desc_nulls_last(), F.col("candidate_rank").asc(), F.col("article_id").asc()
    )
    return candidates.select("customer_idx", F.row_number().over(order).cast("int").alias("rank"), "article_id")


def rank_by_column(spark: SparkSession, data_dir: str, column: str = "item_popularity_count") -> DataFrame:
    """Valid candidates re-ordered by one feature column, largest first."""
    return rank_by_column_for(pipeline(spark, data_dir).eval_features("valid"), column)


def ranking_order_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall@K / NDCG@K of the valid candidates ordered by model score, popularity and ranker."""
    p = pipeline(spark, data_dir)
    feats = p.eval_features("valid")
    truth = p.truth("valid")
    orderings = [
        ("als_score", rank_by_column_for(feats, "als_score")),
        ("item_popularity_count", rank_by_column_for(feats, "item_popularity_count")),
        ("ranker", rank_by_score(score_rows(p.ranker_model(), feats))),
    ]
    out = None
    for name, preds in orderings:
        part = metrics.evaluate(preds, truth, p.params.k_values).select(
            F.lit(name).alias("ordering"), "k", "recall", "ndcg"
        )
        out = part if out is None else out.unionByName(part)
    return out


def als_alpha_sweep(spark: SparkSession, data_dir: str, alphas: tuple[int, ...] = (15, 40, 100)) -> DataFrame:
    """Refit the factor model per confidence weight; warm valid Recall/NDCG; best by Recall@max K."""
    p = pipeline(spark, data_dir)
    ks = p.params.k_values
    warm_truth = p.truth("valid").join(p.train().select("customer_idx").distinct(), "customer_idx", "left_semi")
    out = None
    for a in alphas:
        preds = p.candidates(float(a))
        part = metrics.evaluate(preds, warm_truth, ks).select(
            F.lit(int(a)).alias("alpha"), "k", "recall", "ndcg", "n_users"
        )
        out = part if out is None else out.unionByName(part)
    top_k = max(ks)
    best = (
        out.filter(F.col("k") == top_k)
        .agg(F.min(F.struct((-F.col("recall")).alias("neg"), F.col("alpha"))).alias("_b"))
        .select(F.col("_b.alpha").alias("_best_alpha"), F.lit(1).alias("_one"))
    )
    return out.withColumn("_one", F.lit(1)).join(F.broadcast(best), "_one", "left").select(
        "alpha", "k", "recall", "ndcg", "n_users", (F.col("alpha") == F.col("_best_alpha")).alias("is_best")
    )


def ranker_learning_rate_sweep(
    spark: SparkSession, data_dir: str, rates: tuple[float, ...] = (0.03, 0.05, 0.1)
) -> DataFrame:
    """Ranker fitted for several learning rates on one customer sample: best round, its held-out loss, top 5 features."""
    p = pipeline(spark, data_dir)
    rows = []
    for rate, (model, fit) in zip(rates, p.ranker_models(rates), strict=True):
        best, _ = best_round(fit.losses, p.params.ranker_patience)
        rows.append((float(rate), best, fit.losses[best - 1], [name for name, _ in ranker.importance_rows(model)[:5]]))
    return spark.createDataFrame(
        rows, "learning_rate double, best_iteration int, best_score double, top_features array<string>"
    )


def ranker_objective_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid Recall@K and NDCG@K of the ranker trained on order and of one trained on single rows' labels."""
    p = pipeline(spark, data_dir)
    parts = []
    for objective in (ORDER, LABEL):
        ranked = rank_by_score(score_rows(p.ranker_model(objective), p.eval_features("valid")))
        parts.append(metrics.evaluate(ranked, p.truth("valid"), p.params.k_values).select(F.lit(objective).alias("objective"), "k", "recall", "ndcg"))
    return parts[0].unionByName(parts[1])


def ranker_early_stopping_curve(spark: SparkSession, data_dir: str, patience: int = 50) -> DataFrame:
    """Held-out log loss of the ranker trained on labels after each of all its rounds, and the round that patience keeps."""
    p = pipeline(spark, data_dir).params
    sample, held_out = pipeline(spark, data_dir).ranker_sample(), pipeline(spark, data_dir).ranker_stop_rows()
    (_, fit), = ranker.fit_rankers(sample, held_out, [p.ranker_learning_rate], p.ranker_max_rounds, p.ranker_depth, None, LABEL)
    chosen, _ = best_round(fit.losses, patience)
    rows, best = [], 0
    for at, loss in enumerate(fit.losses):
        best = at if loss < fit.losses[best] else best
        rows.append((at + 1, loss, fit.losses[best], at - best, at + 1 == chosen))
    return spark.createDataFrame(rows, "round int, held_out_loss double, best_loss double, rounds_since_best int, chosen boolean")


def recall_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recall@K of each valid customer's popularity list."""
    per_user = _popularity_metrics(pipeline(spark, data_dir), "valid", [k])
    return per_user.select("customer_idx", "hits", "n_relevant", "recall")


RECALL_PER_USER_SQL = with_base(
    "SELECT * FROM (WITH "
    + _GT.format(split="valid")
    + ","
    + _POP_METRICS
    + "SELECT customer_idx, hits, n_rel AS n_relevant, hits / n_rel AS recall FROM per_user WHERE k = 10)"
)


def ndcg_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """NDCG@K (binary gain) of each valid customer's popularity list."""
    per_user = _popularity_metrics(pipeline(spark, data_dir), "valid", [k])
    return per_user.select("customer_idx", "dcg", "idcg", "ndcg")


NDCG_PER_USER_SQL = with_base(
    "SELECT * FROM (WITH "
    + _GT.format(split="valid")
    + ","
    + _POP_METRICS
    + """SELECT pu.customer_idx, pu.dcg, i.idcg, pu.dcg / i.idcg AS ndcg
FROM per_user pu JOIN ideal i ON i.m = least(pu.n_rel, pu.k) WHERE pu.k = 10)"""
)


def missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ground-truth customers without any model-with-fallback prediction (should be none)."""
    p = pipeline(spark, data_dir)
    return metrics.missing_predictions(predictions_with_fallback_for(p, "valid"), p.truth("valid"))
