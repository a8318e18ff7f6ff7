"""Feature diagnostics and shared-list metrics over generated rows, against pandas or plain Python."""

import math
import random
from statistics import mean, median

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import metrics, popularity
from shelfrank.operators.positions import exact_medians
from shelfrank.plans import evaluation


def test_medians_of_groups(spark):
    rng = random.Random(9)
    values = [(g, rng.choice((None, rng.random(), 0.5))) for g in "abc" for _ in range(rng.randint(30, 60))] + [("one", 4.0), ("none", None)]
    found = {r["g"]: r["median"] for r in exact_medians(spark.createDataFrame(values, "g string, v double"), "v", ["g"]).collect()}
    assert found == {g: pytest.approx(median(v for h, v in values if h == g and v is not None)) for g in ("a", "b", "c", "one")}


def test_one_list_for_all_scores_like_a_list_each(spark):
    rng = random.Random(12)
    truth = spark.createDataFrame(sorted({(rng.randint(0, 30), rng.randint(0, 40)) for _ in range(200)}), "customer_idx long, article_id int")
    listed = spark.createDataFrame([(k + 1, a) for k, a in enumerate(rng.sample(range(60), 25))], "rank int, article_id int")
    candidates = spark.createDataFrame([(c, k + 1, a) for c in range(0, 30, 2) for k, a in enumerate(rng.sample(range(40), 12))], "customer_idx long, rank int, article_id int")
    by_key = lambda df: sorted(tuple(r) for r in df.select("customer_idx", "k", "hits", "n_relevant", F.round("dcg", 9), F.round("ndcg", 9)).collect())

    copied = popularity.same_list_for_users(truth, listed)
    assert by_key(metrics.shared_list_metrics(listed, truth, [5, 20])) == by_key(metrics.per_user_metrics(copied, truth, [5, 20]))
    assert metrics.shared_list_metrics(listed.limit(0), truth, [5]).count() == 0

    unknown = copied.join(candidates, "customer_idx", "left_anti").select("customer_idx", "rank", "article_id")
    mixed = evaluation.metrics_with_fallback(candidates, listed, truth, [5, 20])
    assert by_key(mixed) == by_key(metrics.per_user_metrics(candidates.unionByName(unknown), truth, [5, 20]))
    assert {r["customer_idx"] % 2 for r in mixed.filter("source = 'als'").collect()} == {0}
