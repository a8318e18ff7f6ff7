"""Batch jobs of the recommender and the tables they hand to each other.

Every public function here takes ``(spark, data_dir)`` -- the session and
the folder holding the raw tables -- and returns a DataFrame.  Shared tables
come from the session's ``Pipeline``, so a job that needs the split or the
factor model reuses what an earlier job already built.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import cleaning, factors, popularity, ranker, sampling
from shelfrank.operators import split as splitting
from shelfrank.operators.metrics import evaluate
from shelfrank.operators.positions import dense_index
from shelfrank.plans.pipeline import Pipeline
from shelfrank.plans.sql_statements import with_base

log = logging.getLogger("shelfrank")


def pipeline(spark: SparkSession, data_dir: str) -> Pipeline:
    return Pipeline.for_session(spark, data_dir)


# ---- ETL ----------------------------------------------------------------

def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw tables, swap hex customer ids for dense integers, write all four tables.

    Returns the clean purchase table: one row per raw row (repeats kept),
    parsed sale day, customer_idx null for ids missing from the register.
    """
    return pipeline(spark, data_dir).run_etl()


ETL_JOB_SQL = with_base("SELECT * FROM clean")


def customer_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, repeatable 0-based index of every customer id in byte order."""
    return pipeline(spark, data_dir).mapping()


CUSTOMER_ID_MAPPING_SQL = with_base("SELECT * FROM mapping")


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer register keyed by customer_idx with boolean flags and whole-year age."""
    return pipeline(spark, data_dir).customers_clean()


CUSTOMERS_CLEAN_SQL = with_base("SELECT * FROM clean_customers")


def articles_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue read by column name with its declared types, text unchanged."""
    return pipeline(spark, data_dir).articles()


ARTICLES_TYPED_SQL = "SELECT * FROM articles"


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and customer rows whose customer id has no index (exact text)."""
    p = pipeline(spark, data_dir)
    return cleaning.unmapped_key_counts(p.typed("purchases"), p.typed("customers"), p.mapping())


UNMAPPED_KEYS_SQL = with_base(
    """
SELECT 'purchases' AS "table", count(*) AS n_rows,
       count(*) FILTER (WHERE m.customer_idx IS NULL) AS n_unmapped
FROM purchases p LEFT JOIN mapping m ON p.customer_id = m.customer_id
UNION ALL
SELECT 'customers', count(*), count(*) FILTER (WHERE m.customer_idx IS NULL)
FROM customers c LEFT JOIN mapping m ON c.customer_id = m.customer_id
"""
)


# ---- split --------------------------------------------------------------

def split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered train, valid and test rows with their split label.

    Logs rows, customers and date range per split and what the outlier
    filter removed.
    """
    p = pipeline(spark, data_dir)
    table = p.split_table()
    for row in split_summary(spark, data_dir).collect():
        log.info(
            "%s: %d rows, %d customers, %s..%s", row["split"], row["n_rows"], row["n_users"], row["min_date"], row["max_date"]
        )
    removed = splitting.outlier_customers(p.train_raw(), p.params.max_transactions).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows")
    )
    r = removed.first()
    log.info("outlier filter removed %d customers with %d train rows", r["customers"], r["rows"])
    return table


SPLIT_JOB_SQL = with_base(
    """
SELECT *, 'train' AS split FROM train
UNION ALL SELECT *, 'valid' FROM valid
UNION ALL SELECT *, 'test' FROM test
"""
)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers, cold customers and date range of train_raw, train, valid and test."""
    p = pipeline(spark, data_dir)
    train_users = p.train().select("customer_idx").distinct().withColumn("_warm", F.lit(True))

    def summary(rows: DataFrame, name: str, with_cold: bool) -> DataFrame:
        tagged = rows.join(train_users, "customer_idx", "left") if with_cold else rows.withColumn("_warm", F.lit(True))
        return tagged.agg(
            F.lit(name).alias("split"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("customer_idx").alias("n_users"),
            F.count_distinct(F.when(F.col("_warm").isNull(), F.col("customer_idx"))).alias("n_cold"),
            F.min("t_dat").alias("min_date"),
            F.max("t_dat").alias("max_date"),
        )

    parts = [
        summary(p.train_raw(), "train_raw", False),
        summary(p.train(), "train", False),
        summary(p.valid(), "valid", True),
        summary(p.test(), "test", True),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("n_days", (F.datediff("max_date", "min_date") + 1).cast("int"))


_SUMMARY_PART = """
SELECT '{name}' AS split, count(*) AS n_rows, count(DISTINCT r.customer_idx) AS n_users,
       {cold} AS n_cold, min(t_dat) AS min_date, max(t_dat) AS max_date,
       CAST(date_diff('day', min(t_dat), max(t_dat)) + 1 AS INTEGER) AS n_days
FROM {table} r
"""
_COLD = "count(DISTINCT r.customer_idx) FILTER (WHERE r.customer_idx NOT IN (SELECT customer_idx FROM train))"
SPLIT_SUMMARY_SQL = with_base(
    "\nUNION ALL\n".join(
        [
            _SUMMARY_PART.format(name="train_raw", table="(SELECT * FROM labelled WHERE split = 'train')", cold="0"),
            _SUMMARY_PART.format(name="train", table="train", cold="0"),
            _SUMMARY_PART.format(name="valid", table="valid", cold=_COLD),
            _SUMMARY_PART.format(name="test", table="test", cold=_COLD),
        ]
    )
)


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside their split's window, per split; raises when any split is not ok."""
    p = pipeline(spark, data_dir)
    bounds = splitting.window_bounds(p.params)
    parts = []
    for name in splitting.SPLITS:
        lo, hi = bounds[name]
        inside = F.col("t_dat") <= F.lit(hi)
        if lo is not None:
            inside = inside & (F.col("t_dat") > F.lit(lo))
        parts.append(
            p.split_rows(name).agg(
                F.lit(name).alias("split"), F.count(F.when(~F.coalesce(inside, F.lit(False)), 1)).alias("n_outside")
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("ok", F.col("n_outside") == 0)
    bad = [r["split"] for r in out.filter(~F.col("ok")).collect()]
    if bad:
        raise AssertionError(f"rows outside their split window in: {', '.join(bad)}")
    return out


LEAKAGE_CHECK_SQL = with_base(
    """
SELECT 'train' AS split, count(*) FILTER (WHERE NOT coalesce(t_dat <= DATE '2020-08-11', false)) AS n_outside,
       count(*) FILTER (WHERE NOT coalesce(t_dat <= DATE '2020-08-11', false)) = 0 AS ok FROM train
UNION ALL
SELECT 'valid', count(*) FILTER (WHERE NOT coalesce(t_dat > DATE '2020-08-11' AND t_dat <= DATE '2020-09-01', false)),
       count(*) FILTER (WHERE NOT coalesce(t_dat > DATE '2020-08-11' AND t_dat <= DATE '2020-09-01', false)) = 0 FROM valid
UNION ALL
SELECT 'test', count(*) FILTER (WHERE NOT coalesce(t_dat > DATE '2020-09-01' AND t_dat <= DATE '2020-09-22', false)),
       count(*) FILTER (WHERE NOT coalesce(t_dat > DATE '2020-09-01' AND t_dat <= DATE '2020-09-22', false)) = 0 FROM test
"""
)


def ground_truth(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """Distinct (customer_idx, article_id) bought in the valid (or test) window."""
    return pipeline(spark, data_dir).truth(split)


GROUND_TRUTH_SQL = with_base(
    "SELECT DISTINCT customer_idx, article_id FROM valid WHERE customer_idx IS NOT NULL"
)


# ---- popularity ---------------------------------------------------------

def popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 articles of filtered train by distinct buyers: the fallback list."""
    return pipeline(spark, data_dir).popularity()


POPULARITY_JOB_SQL = with_base("SELECT * FROM popularity")


def popularity_top_k(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """The first k entries of the popularity list (the whole list without k)."""
    return pipeline(spark, data_dir).popularity_model().recommend(k)


POPULARITY_TOP_K_SQL = POPULARITY_JOB_SQL


def popularity_for_users(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """The same popularity list for every customer of the valid window."""
    p = pipeline(spark, data_dir)
    return p.popularity_model().recommend_for_users(p.eval_customers("valid"), k)


POPULARITY_FOR_USERS_SQL = with_base(
    """
SELECT u.customer_idx, p.rank, p.article_id
FROM (SELECT DISTINCT customer_idx FROM valid WHERE customer_idx IS NOT NULL) u, popularity p
"""
)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers the model serves and how long the fallback list is."""
    p = pipeline(spark, data_dir)
    return coverage_of(p.train(), p.popularity())


def coverage_of(train: DataFrame, ranked: DataFrame) -> DataFrame:
    """One row: customers the model serves, fallback list length, and ok / not_ready."""
    users = train.agg(F.count_distinct("customer_idx").alias("als_users_loaded"))
    items = ranked.agg(F.count(F.lit(1)).alias("popularity_items_loaded"))
    # Two one-row aggregates side by side.
    return coverage_status(users.withColumn("_one", F.lit(1)).join(items.withColumn("_one", F.lit(1)), "_one"))


def coverage_status(counts: DataFrame) -> DataFrame:
    """Both counts after their status: ok if neither is 0, else not_ready."""
    return counts.select(
        F.when((F.col("als_users_loaded") > 0) & (F.col("popularity_items_loaded") > 0), "ok")
        .otherwise("not_ready")
        .alias("status"),
        "als_users_loaded",
        "popularity_items_loaded",
    )


COVERAGE_SUMMARY_SQL = with_base(
    """
SELECT CASE WHEN u > 0 AND i > 0 THEN 'ok' ELSE 'not_ready' END AS status,
       u AS als_users_loaded, i AS popularity_items_loaded
FROM (SELECT count(DISTINCT customer_idx) AS u FROM train), (SELECT count(*) AS i FROM popularity)
"""
)


# ---- indexes and interactions ---------------------------------------------

def article_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of the articles of filtered train."""
    return dense_index(pipeline(spark, data_dir).train(), ["article_id"], "article_idx")


ARTICLE_INDEX_SQL = with_base(
    """
SELECT article_id, CAST(row_number() OVER (ORDER BY article_id) - 1 AS BIGINT) AS article_idx
FROM (SELECT DISTINCT article_id FROM train)
"""
)


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of the customers of filtered train."""
    return dense_index(pipeline(spark, data_dir).train(), ["customer_idx"], "matrix_user_idx")


USER_INDEX_SQL = with_base(
    """
SELECT customer_idx, CAST(row_number() OVER (ORDER BY customer_idx) - 1 AS BIGINT) AS matrix_user_idx
FROM (SELECT DISTINCT customer_idx FROM train)
"""
)


def interaction_confidence(spark: SparkSession, data_dir: str, alpha: float = 40.0) -> DataFrame:
    """Per train pair: matrix coordinates, row count n and confidence 1 + alpha * n."""
    train = pipeline(spark, data_dir).train()
    return factors.interaction_confidence(
        factors.pair_counts(train),
        dense_index(train, ["customer_idx"], "matrix_user_idx"),
        dense_index(train, ["article_id"], "article_idx"),
        alpha,
    )


INTERACTION_CONFIDENCE_SQL = with_base(
    """
SELECT t.customer_idx, t.article_id, u.matrix_user_idx, a.article_idx, t.n, 1 + 40.0 * t.n AS confidence
FROM (SELECT customer_idx, article_id, count(*) AS n FROM train GROUP BY 1, 2) t
JOIN (SELECT customer_idx, CAST(row_number() OVER (ORDER BY customer_idx) - 1 AS BIGINT) AS matrix_user_idx
      FROM (SELECT DISTINCT customer_idx FROM train)) u USING (customer_idx)
JOIN (SELECT article_id, CAST(row_number() OVER (ORDER BY article_id) - 1 AS BIGINT) AS article_idx
      FROM (SELECT DISTINCT article_id FROM train)) a USING (article_id)
"""
)


def interaction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, items, non-zero pairs and fill of the train purchase matrix."""
    counts = factors.pair_counts(pipeline(spark, data_dir).train())
    return counts.agg(
        F.count_distinct("customer_idx").alias("n_users"),
        F.count_distinct("article_id").alias("n_items"),
        F.count(F.lit(1)).alias("nnz"),
    ).withColumn(
        "density",
        F.when(
            F.col("n_users") * F.col("n_items") > 0,
            F.col("nnz") / (F.col("n_users").cast("double") * F.col("n_items")),
        ).otherwise(F.lit(0.0)),
    )


INTERACTION_DENSITY_SQL = with_base(
    """
SELECT count(DISTINCT customer_idx) AS n_users, count(DISTINCT article_id) AS n_items,
       count(*) AS nnz,
       CASE WHEN count(DISTINCT customer_idx) * count(DISTINCT article_id) > 0
            THEN count(*) / (count(DISTINCT customer_idx) * CAST(count(DISTINCT article_id) AS DOUBLE)) ELSE 0.0 END AS density
FROM (SELECT DISTINCT customer_idx, article_id FROM train)
"""
)


# ---- factor model -------------------------------------------------------

def als_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the factor model on filtered train; up to 100 unbought candidates per train customer."""
    return pipeline(spark, data_dir).candidates()


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and article factor vectors of the fitted model."""
    return factors.factor_vectors(pipeline(spark, data_dir).als_model())


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score of each valid purchase pair; null when a side is unknown to the model."""
    p = pipeline(spark, data_dir)
    pairs = p.valid().select("customer_idx", "article_id")
    return factors.score_pairs(p.als_model(), pairs).select("customer_idx", "article_id", "score")


# ---- features -----------------------------------------------------------

def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train customer: rows, distinct articles, mean price, days since last purchase."""
    return pipeline(spark, data_dir).user_features()


USER_FEATURES_SQL = with_base(
    """
SELECT customer_idx, count(*) AS user_total_purchases, count(DISTINCT article_id) AS user_unique_articles,
       avg(price) AS user_avg_price,
       CAST(date_diff('day', max(t_dat), DATE '2020-08-11') AS INTEGER) AS user_days_since_last_purchase
FROM train GROUP BY customer_idx
"""
)


def user_favorite_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train customer's most bought product group (ties by name, null last)."""
    return pipeline(spark, data_dir).user_favorite_group()


FAVORITE_GROUP_CTE = """
fav AS (
  SELECT customer_idx, product_group_name AS user_favorite_product_group FROM (
    SELECT customer_idx, product_group_name,
           row_number() OVER (PARTITION BY customer_idx
                              ORDER BY n DESC, product_group_name ASC NULLS LAST) AS r
    FROM (SELECT t.customer_idx, a.product_group_name, count(*) AS n
          FROM train t LEFT JOIN articles a ON t.article_id = a.article_id
          GROUP BY 1, 2)
  ) WHERE r = 1
)
"""
USER_FAVORITE_GROUP_SQL = with_base(
    "SELECT * FROM (WITH " + FAVORITE_GROUP_CTE.strip() + " SELECT * FROM fav)"
)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train article: distinct buyers, mean and sample std of price, days since first sale."""
    return pipeline(spark, data_dir).item_features()


ITEM_FEATURES_SQL = with_base(
    """
SELECT article_id, count(DISTINCT customer_idx) AS item_popularity_count, avg(price) AS item_avg_price,
       stddev_samp(price) AS item_price_volatility,
       CAST(date_diff('day', min(t_dat), DATE '2020-08-11') AS INTEGER) AS item_days_since_first_sale
FROM train GROUP BY article_id
"""
)


def item_age_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted median buyer age per train article."""
    return pipeline(spark, data_dir).item_age_affinity()


ITEM_AGE_AFFINITY_SQL = with_base(
    """
SELECT t.article_id, CAST(median(c.age) AS DOUBLE) AS item_age_bucket_affinity
FROM train t LEFT JOIN clean_customers c ON t.customer_idx = c.customer_idx
GROUP BY t.article_id
"""
)


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train purchases, label 1."""
    return pipeline(spark, data_dir).positives()


POSITIVE_PAIRS_SQL = with_base("SELECT DISTINCT customer_idx, article_id, 1 AS label FROM train")


def _popularity_candidates(p: Pipeline) -> DataFrame:
    """Every train customer crossed with the popularity list: deterministic candidates."""
    return popularity.same_list_for_users(p.positives(), p.popularity())


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded negatives per train customer, drawn from the popularity list minus its purchases."""
    p = pipeline(spark, data_dir)
    q = p.params
    return sampling.negative_samples(
        p.positives(), _popularity_candidates(p), q.negative_ratio, q.negative_top_k, q.seed
    )


NEGATIVES_CTE = """
pos AS (SELECT DISTINCT customer_idx, article_id FROM train),
npos AS (SELECT customer_idx, count(*) AS n_pos FROM pos GROUP BY customer_idx),
pool AS (
  SELECT c.customer_idx, c.article_id, n.n_pos
  FROM (SELECT u.customer_idx, p.article_id FROM npos u, popularity p) c
  JOIN npos n USING (customer_idx)
  WHERE NOT EXISTS (SELECT 1 FROM pos WHERE pos.customer_idx = c.customer_idx AND pos.article_id = c.article_id)
),
neg AS (
  SELECT customer_idx, article_id, 0 AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_idx
        ORDER BY md5('42:' || CAST(customer_idx AS VARCHAR) || ':' || CAST(article_id AS VARCHAR)), article_id) AS r
    FROM pool
  ) WHERE r <= greatest(4 * n_pos, greatest(100 - n_pos, 0))
)
"""
NEGATIVE_SAMPLES_SQL = with_base("SELECT * FROM (WITH " + NEGATIVES_CTE.strip() + " SELECT * FROM neg)")


def users_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train customers with positives but no model candidate row."""
    p = pipeline(spark, data_dir)
    return sampling.users_without_candidates(p.positives(), p.candidates())


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives and seeded popularity negatives, written clustered by customer."""
    p = pipeline(spark, data_dir)
    pairs = p.positives().unionByName(negative_samples(spark, data_dir))
    return p.stages.table(
        "training_pairs_popularity",
        lambda: pairs.repartition("customer_idx").sortWithinPartitions("customer_idx", "article_id"),
    )


TRAINING_PAIRS_SQL = with_base(
    "SELECT * FROM (WITH " + NEGATIVES_CTE.strip() + " SELECT customer_idx, article_id, 1 AS label FROM pos "
    "UNION ALL SELECT * FROM neg)"
)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, item and pair features attached to the positive and negative training pairs."""
    p = pipeline(spark, data_dir)
    table = p.pair_features(training_pairs(spark, data_dir))
    return table.select(
        "customer_idx",
        "article_id",
        "user_avg_price",
        "user_favorite_product_group",
        "item_avg_price",
        "item_age_bucket_affinity",
        "age",
        "product_group_name",
        "same_product_group_as_history",
        "price_diff_from_user_avg",
        "user_age_diff_from_item_typical_buyer",
        "is_cold_user",
        "is_cold_item",
    )


PAIR_FEATURES_SQL = with_base(
    "SELECT * FROM (WITH "
    + NEGATIVES_CTE.strip()
    + ",\n"
    + FAVORITE_GROUP_CTE.strip()
    + """,
pairs AS (SELECT customer_idx, article_id FROM pos UNION ALL SELECT customer_idx, article_id FROM neg),
uf AS (SELECT customer_idx, avg(price) AS user_avg_price, count(*) AS n FROM train GROUP BY customer_idx),
itf AS (SELECT article_id, avg(price) AS item_avg_price, true AS present FROM train GROUP BY article_id),
aff AS (SELECT t.article_id, CAST(median(c.age) AS DOUBLE) AS item_age_bucket_affinity
        FROM train t LEFT JOIN clean_customers c ON t.customer_idx = c.customer_idx GROUP BY t.article_id)
SELECT p.customer_idx, p.article_id, uf.user_avg_price, fav.user_favorite_product_group,
       itf.item_avg_price, aff.item_age_bucket_affinity, cc.age, a.product_group_name,
       a.product_group_name = fav.user_favorite_product_group AS same_product_group_as_history,
       itf.item_avg_price - uf.user_avg_price AS price_diff_from_user_avg,
       CAST(cc.age AS DOUBLE) - aff.item_age_bucket_affinity AS user_age_diff_from_item_typical_buyer,
       uf.n IS NULL AS is_cold_user, itf.present IS NULL AS is_cold_item
FROM pairs p
LEFT JOIN uf USING (customer_idx)
LEFT JOIN fav USING (customer_idx)
LEFT JOIN clean_customers cc USING (customer_idx)
LEFT JOIN itf USING (article_id)
LEFT JOIN aff USING (article_id)
LEFT JOIN articles a USING (article_id))"""
)


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled ranker training table: positives and sampled model negatives with all features."""
    p = pipeline(spark, data_dir)
    missing = users_without_candidates(spark, data_dir).count()
    if missing:
        log.warning("%d customers have positives but no candidates", missing)
    return p.training_table()


def eval_features_job(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """Write the valid and test feature tables and return the one asked for.

    Rows are unlabelled; warm customers have their model candidates, cold ones
    the popularity list.
    """
    p = pipeline(spark, data_dir)
    return {name: p.eval_features(name) for name in ("valid", "test")}[split]


def cold_fallback_candidates(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """The full popularity list, without score, for split customers unknown to the model."""
    return pipeline(spark, data_dir).cold_fallback_candidates(split)


COLD_FALLBACK_CANDIDATES_SQL = with_base(
    """
SELECT u.customer_idx, p.article_id, p.rank AS candidate_rank, CAST(NULL AS FLOAT) AS als_score
FROM (SELECT DISTINCT customer_idx FROM valid WHERE customer_idx IS NOT NULL
      AND customer_idx NOT IN (SELECT customer_idx FROM train)) u, popularity p
"""
)


def eval_labels(spark: SparkSession, data_dir: str, split: str = "valid") -> DataFrame:
    """Each candidate of a split marked 1 when the customer bought it in that window."""
    return pipeline(spark, data_dir).labelled_eval_features(split)


# ---- re-ranker ----------------------------------------------------------

def ranker_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows prepared for the ranker: ordered by customer, null group named, flags as tinyint."""
    return ranker.ranker_input(pipeline(spark, data_dir).training_table())


def sample_by_user(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """All filtered-train rows of a seeded sample of max(1, floor(n * fraction)) customers."""
    p = pipeline(spark, data_dir)
    return sampling.sample_by_user(p.train(), fraction, p.params.seed)


SAMPLE_BY_USER_SQL = with_base(
    """
SELECT t.* FROM train t JOIN (
  SELECT customer_idx FROM (SELECT DISTINCT customer_idx FROM train)
  ORDER BY md5('42:' || CAST(customer_idx AS VARCHAR)), customer_idx
  LIMIT (SELECT greatest(1, CAST(floor(count(DISTINCT customer_idx) * 0.05) AS BIGINT)) FROM train)
) s USING (customer_idx)
"""
)


def ranker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the re-ranker on sampled training customers and re-rank every valid candidate list.

    Also saves the model, logs the feature importance and the valid
    Recall@K / NDCG@K of the re-ranked lists.
    """
    p = pipeline(spark, data_dir)
    predictions = p.ranker_predictions("valid")
    for name, value in ranker.importance_rows(p.ranker_model()):
        log.info("importance %s = %.4f", name, value)
    for row in evaluate(predictions, p.truth("valid"), p.params.k_values).collect():
        log.info("ranker valid k=%d recall=%.4f ndcg=%.4f", row["k"], row["recall"], row["ndcg"])
    return predictions


def ranker_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid candidates re-ranked by the fitted ranker's score, ties by candidate rank."""
    return pipeline(spark, data_dir).ranker_predictions("valid")


def ranker_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranker's 14 features by importance, highest first."""
    return ranker.feature_importance(pipeline(spark, data_dir).ranker_model(), spark)
