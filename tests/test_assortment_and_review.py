"""Companions and likenesses against plain SQL; model reports on built rows and against the evaluation jobs."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from shelfrank.operators.popularity import lists_by_age, popularity_list
from shelfrank.plans import evaluation, jobs


def test_age_lists_of_any_width_equal_the_common_list(spark):
    rng = random.Random(3)
    train = spark.createDataFrame([(rng.randint(0, 30), rng.randint(0, 20)) for _ in range(300)], "customer_idx long, article_id int")
    customers = spark.createDataFrame([(c, 16 + c * 2) for c in range(31)], "customer_idx long, age int").selectExpr("customer_idx", "cast(age as tinyint) age")
    common = [tuple(r) for r in popularity_list(train, 10).orderBy("rank").collect()]
    by_age = {}
    for r in lists_by_age(train, customers, 200, 10).orderBy("age", "rank").collect():
        by_age.setdefault(r.age, []).append((r["rank"], r.article_id, r.n_buyers))
    assert len(by_age) == 31 and all(found == common for found in by_age.values())
    assert lists_by_age(train, customers.withColumn("age", F.lit(None).cast("tinyint")), 5, 10).count() == 0
