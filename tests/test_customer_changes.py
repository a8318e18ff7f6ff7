"""Deliveries keep earlier indexes; erased customers leave no row and no older table."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.factors import factor_vectors
from shelfrank.operators.serving import answer_requests
from shelfrank.params import Params
from shelfrank.plans import customer_changes as changes
from shelfrank.plans.pipeline import Pipeline
from tests.oracle import compare

RAW = "t_dat string, customer_id string, article_id int, price float, sales_channel_id tinyint"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(changes.incremental_load_job, changes.INCREMENTAL_LOAD_JOB_SQL), (changes.erase_customers_job, changes.ERASE_CUSTOMERS_JOB_SQL)])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    ok, message = compare(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")
    assert ok, message


def test_deliveries_add_without_renumbering(spark, tmp_path):
    """Customer ids are made up for the test."""
    store = changes.DeliveredPurchases(spark, str(tmp_path))

    def load(number, ids, sales):
        customers = spark.createDataFrame([(i,) for i in ids], "customer_id string")
        return store.load(number, customers, spark.createDataFrame([(day, who, 1, 0.5, 1) for day, who in sales], RAW))

    def state():
        bought = sorted(str(r.customer_idx) for r in store.purchases().collect())
        return {r.customer_id: (r.customer_idx, r.delivery) for r in store.customers().collect()}, bought

    with pytest.raises(ValueError):
        load(2, ["a"], [])
    assert load(1, ["m", "z", "m", None], [("2020-01-01", "m"), ("2020-01-01", "m"), ("2020-01-02", "stranger")])
    first = ({"m": (0, 1), "z": (1, 1)}, ["0", "0", "None"])
    assert state() == first
    with pytest.raises(Exception, match="unparseable sale day"):
        load(2, ["a"], [("2 January", "a")])
    assert state() == first
    assert not load(1, ["b"], [("2020-01-03", "b")])
    assert state() == first
    assert load(2, ["n", "a", "z"], [("2020-02-01", "a"), ("2020-02-01", "z")])
    assert state() == ({"m": (0, 1), "z": (1, 1), "a": (2, 2), "n": (3, 2)}, ["0", "0", "1", "2", "None"])


def test_erasure_leaves_everyone_else_alone(spark, sf001, tmp_path, monkeypatch):
    p = Pipeline(spark, sf001, Params(als_factors=4, als_iterations=2), work_dir=str(tmp_path))
    asked = p.candidates().select("customer_idx").distinct().orderBy("customer_idx").limit(3).join(p.mapping(), "customer_idx")
    ids = [(r.customer_id, r.customer_idx) for r in asked.collect()]
    gone = [idx for _, idx in ids]
    who = spark.createDataFrame([*ids, ("nobody", None)], "customer_id string, customer_idx bigint")

    def rows():
        tables = [p.mapping(), p.customers_clean(), p.purchases_clean(), p.split_table(), p.candidates()]
        vectors = factor_vectors(p.als_model()).filter("side = 'customer'").withColumnRenamed("id", "customer_idx")
        return [sorted(map(str, t.filter(F.col("customer_idx").isNull() | ~F.col("customer_idx").isin(gone)).collect())) for t in [*tables, vectors]]

    before = rows()
    popular = p.popularity()
    top = [r.article_id for r in popular.orderBy("rank").limit(5).collect()]

    # The first run fails before the purchases are rewritten; the second ends the work.
    replace = p.stages.replace

    def failing(name, write):
        if name == "purchases_clean":
            raise OSError("disk full")
        replace(name, write)

    with monkeypatch.context() as patch:
        patch.setattr(p.stages, "replace", failing)
        with pytest.raises(OSError):
            changes.erase_customers(p, who)
    assert {r.table_name: r.n_removed > 0 for r in changes.erase_customers(p, who).collect()}["purchases"]
    assert rows() == before
    assert all(r.n_removed == 0 for r in changes.erase_customers(p, who).collect())
    assert factor_vectors(p.als_model()).filter(F.col("id").isin(gone) & (F.col("side") == "customer")).count() == 0
    for folder in tmp_path.iterdir():  # no older table is left
        if any(Path(folder).glob("**/*.parquet")) and not folder.name.startswith("als_"):
            stored = spark.read.parquet(str(folder))
            if "customer_idx" in stored.columns:
                assert stored.filter(F.col("customer_idx").isin(gone)).count() == 0
    assert len(list(tmp_path.glob("als_*"))) == 1

    requests = spark.createDataFrame([(1, ids[0][0], 5)], "request_id bigint, customer_id string, top_k int")
    answer = answer_requests(requests, p.mapping(), p.candidates(), p.popularity()).first()
    assert answer.source == "popularity_fallback" and len(answer.recommendations) == len(top)
