"""Streaming jobs run over a data folder: each call processes what has arrived and stops.

Checkpoints and update logs live under ``state_dir``.  Give the same shared
folder each time and a job resumes where the last call stopped, also after the
driver was restarted.  Without it they live under the session's work folder and
last as long as the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.jobs import pipeline
from shelfrank.streaming import jobs


def _paths(spark: SparkSession, data_dir: str, name: str, state_dir: str | None) -> tuple[str, str]:
    root = f"{state_dir or pipeline(spark, data_dir).stages.root}/streams/{name}"
    return f"{root}/output", f"{root}/checkpoint"


def purchases_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Raw purchase files appended exactly once to the clean purchase table."""
    out, ckpt = _paths(spark, data_dir, "purchases_clean", state_dir)
    mapping = pipeline(spark, data_dir).mapping()
    return jobs.ingest_purchases(spark, jobs.table_glob(data_dir, "purchases"), mapping, out, ckpt)


def daily_volume_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running rows and distinct buyers per sale day over the purchase stream."""
    log, ckpt = _paths(spark, data_dir, "daily_volume", state_dir)
    return jobs.update_daily_volume(spark, jobs.table_glob(data_dir, "purchases"), log, ckpt)


def outlier_customers_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Customers over the train-window row threshold, kept current as purchases arrive."""
    log, ckpt = _paths(spark, data_dir, "outliers", state_dir)
    p = pipeline(spark, data_dir)
    return jobs.update_outlier_customers(spark, jobs.table_glob(data_dir, "purchases"), log, ckpt, p.params)


def popularity_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The fallback popularity list kept current as purchase files arrive."""
    log, ckpt = _paths(spark, data_dir, "popularity", state_dir)
    p = pipeline(spark, data_dir)
    return jobs.update_popularity(spark, jobs.table_glob(data_dir, "purchases"), p.mapping(), log, ckpt, p.params)


def request_stream_answer(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Recommendation requests answered once per request_id as they arrive."""
    log, ckpt = _paths(spark, data_dir, "answers", state_dir)
    p = pipeline(spark, data_dir)
    return jobs.answer_request_stream(
        spark,
        jobs.table_glob(data_dir, "recommend_requests"),
        p.mapping(),
        p.candidates(),
        p.popularity(),
        log,
        ckpt,
        p.params.default_request_k,
    )


# Customers over the train-window row threshold, stated over the raw purchases.
OUTLIER_CUSTOMERS_STREAM_SQL = """
SELECT customer_id, count(*) AS n_rows, min(CAST(t_dat AS DATE)) AS first_day, max(CAST(t_dat AS DATE)) AS last_day
FROM purchases WHERE CAST(t_dat AS DATE) <= DATE '2020-08-11'
GROUP BY customer_id HAVING count(*) > 500
"""
