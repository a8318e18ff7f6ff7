"""Positions, quantiles, sampling and split on small built rows, against brute force."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from shelfrank.operators import features, positions, sampling, split
from shelfrank.params import Params
from shelfrank.workspace import session_settings


def test_dense_index_matches_sorted_order(spark):
    rng = random.Random(7)
    ids = [f"{rng.getrandbits(64):016x}" for _ in range(500)]
    ids += ids[:50] + ["A" * 16, " padded"]  # repeats, case and spaces
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    got = {r["customer_id"]: r["idx"] for r in positions.dense_index(df, ["customer_id"], "idx").collect()}
    expected = {v: i for i, v in enumerate(sorted(set(ids), key=lambda s: s.encode()))}
    assert got == expected


def test_nearest_rank_quantiles_brute_force(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 40) for _ in range(301)] + [None, None]
    groups = [("g1" if i % 3 else "g2") for i in range(len(values))]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v int")
    qs = (0.25, 0.5, 0.75, 0.9)
    got = {(r["g"], r["q"]): r["value"] for r in positions.nearest_rank_quantiles(df, "v", qs, ["g"]).collect()}
    for g in ("g1", "g2"):
        vals = sorted(v for gg, v in zip(groups, values) if gg == g and v is not None)
        for q in qs:
            pos = int(q * (len(vals) - 1) + 0.5)
            assert got[(g, q)] == vals[pos]


def test_first_n_by_is_global(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    got = sorted(r["k"] for r in positions.first_n_by(df, ["k"], 37).collect())
    assert got == list(range(37))


def test_negative_quota_and_pool(spark):
    positives = spark.createDataFrame([(1, 1), (1, 2), (2, 5)], "customer_idx bigint, article_id int")
    cands = spark.createDataFrame(
        [(1, a) for a in range(1, 30)] + [(2, a) for a in range(1, 4)] + [(3, 9)],
        "customer_idx bigint, article_id int",
    )
    neg = sampling.negative_samples(positives, cands, ratio=4, top_k=10, seed=42).collect()
    by = {}
    for r in neg:
        by.setdefault(r["customer_idx"], set()).add(r["article_id"])
    # customer 1: need max(8, 8) = 8 from a pool of 27; customer 2: pool of 3 < 9
    assert len(by[1]) == 8 and not by[1] & {1, 2}
    assert by[2] == {1, 2, 3}
    assert 3 not in by  # no positives, no negatives
    again = sampling.negative_samples(positives, cands, ratio=4, top_k=10, seed=42).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in neg)


def test_sample_by_user_exact_count(spark):
    rows = spark.createDataFrame([(u, a) for u in range(40) for a in range(u % 3 + 1)], "customer_idx bigint, article_id int")
    got = sampling.sample_by_user(rows, 0.1, 42)
    users = {r[0] for r in got.select("customer_idx").distinct().collect()}
    assert len(users) == 4
    assert got.count() == sum(u % 3 + 1 for u in users)
    assert sampling.sample_customers(rows, 0.001, 42).count() == 1


def test_split_windows_and_outlier_filter(spark):
    p = Params(max_transactions=2)
    d = dt.date
    rows = [
        (d(2020, 8, 11), 1, 10), (d(2020, 8, 11), 1, 11), (d(2020, 8, 10), 1, 12),  # 3 train rows: outlier
        (d(2020, 8, 12), 1, 13),  # valid, kept
        (d(2020, 8, 1), 2, 10), (d(2020, 8, 1), 2, 10),  # 2 rows: kept
        (d(2020, 8, 1), None, 10),  # null customer: dropped from train
        (d(2020, 9, 1), None, 10),  # valid keeps null customers
        (d(2020, 9, 22), 3, 10), (d(2020, 9, 23), 3, 10),  # test, then dropped
    ]
    df = spark.createDataFrame(rows, "t_dat date, customer_idx bigint, article_id int").withColumn(
        "price", F.lit(0.1).cast("float")
    ).withColumn("sales_channel_id", F.lit(1).cast("tinyint"))
    got = split.apply_split(df, p).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 2, "valid": 2, "test": 1}


def test_negatives_shuffle_the_candidates_once_by_customer(spark, capsys):
    positives = spark.createDataFrame([(1, 10), (1, None), (2, 11), (None, 10)], "customer_idx bigint, article_id int")
    listed = [(1, 10), (1, 11), (1, 11), (1, None), (2, 10), (2, 11), (3, 10), (None, 12)]
    candidates = spark.createDataFrame(listed, "customer_idx bigint, article_id int")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drawn = sampling.negative_samples(positives, candidates, 4, 100, 42)
        assert sorted(map(str, (tuple(r) for r in drawn.collect()))) == ["(1, 11, 0)", "(1, None, 0)", "(2, 10, 0)"]
        drawn.explain()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert keys and all(re.fullmatch(r"customer_idx#\d+L", key) for key in keys)


def test_pairs_are_shuffled_without_their_features(spark, capsys):
    pairs = spark.createDataFrame([(1, 10, 0.5), (1, 11, None), (None, 10, 0.1)], "customer_idx bigint, article_id int, als_score float")
    customers = spark.createDataFrame(
        [(1, 5, 0.2, "Shoes", 30)], "customer_idx bigint, user_total_purchases bigint, user_avg_price double, user_favorite_product_group string, age tinyint"
    )
    articles = spark.createDataFrame(
        [(10, 7, 0.3, 20.0, "Shoes")], "article_id int, item_popularity_count bigint, item_avg_price double, item_age_bucket_affinity double, product_group_name string"
    )
    table = features.attach_pair_features(pairs, customers, articles, broadcast_articles=True).repartition("customer_idx")
    rows = {(r.customer_idx, r.article_id): (r.same_product_group_as_history, r.is_cold_user, r.is_cold_item) for r in table.collect()}
    assert rows == {(1, 10): (True, False, False), (1, 11): (None, False, True), (None, 10): (None, True, False)}
    table.explain()
    plan = capsys.readouterr().out
    assert plan.index("BroadcastHashJoin [article_id") < plan.index("Exchange hashpartitioning(customer_idx")
