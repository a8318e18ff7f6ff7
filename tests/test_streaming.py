"""Streaming jobs over files that arrive in several runs, against batch results."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfrank.operators import popularity
from shelfrank.operators.cleaning import clean_purchases
from shelfrank.params import Params
from shelfrank.plans.explore import daily_counts
from shelfrank.streaming import jobs

# Made-up purchase rows: repeats, a late row (an earlier day in a later file),
# an id unknown to the register and a customer over the outlier threshold.
FILES = [
    [("2020-08-01", "c1", 10, 0.1, 1), ("2020-08-01", "c1", 10, 0.1, 1), ("2020-08-02", "c2", 20, 0.2, 2)],
    [("2020-08-03", "c3", 10, 0.1, 2), ("2020-07-30", "c2", 30, 0.3, 1), ("2020-08-03", "zz", 10, 0.1, 1)],
    [("2020-08-04", "c4", 10, 0.1, 2)] + [("2020-08-05", "c5", 40 + i % 2, 0.1, 2) for i in range(4)],
]
SCHEMA = "t_dat string, customer_id string, article_id int, price float, sales_channel_id tinyint"
PARAMS = Params(max_transactions=3, popularity_top_n=3)


def write_file(spark, folder, i, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_streams_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    src = os.path.join(root, "src")
    glob = os.path.join(src, "part*", "*.parquet")
    mapping = spark.createDataFrame([(f"c{i}", i) for i in range(1, 6)], "customer_id string, customer_idx bigint")

    def run_all(mapping=mapping):
        daily = jobs.update_daily_volume(spark, glob, f"{root}/dv_log", f"{root}/dv_ck")
        ingested = jobs.ingest_purchases(spark, glob, mapping, f"{root}/clean", f"{root}/clean_ck")
        pop = jobs.update_popularity(spark, glob, mapping, f"{root}/pop_log", f"{root}/pop_ck", PARAMS)
        out = jobs.update_outlier_customers(spark, glob, f"{root}/out_log", f"{root}/out_ck", PARAMS)
        return daily, ingested, pop, out

    write_file(spark, src, 0, FILES[0])
    run_all(spark.createDataFrame([("c2", 0), ("c4", 1)], mapping.schema))  # the other customers join later and move these two
    for i in (1, 2):
        write_file(spark, src, i, FILES[i])
    run_all()
    daily, ingested, pop, out = run_all()  # a run with nothing new must change nothing

    everything = spark.createDataFrame([r for f in FILES for r in f], SCHEMA)
    expected_daily = daily_counts(everything.withColumn("t_dat", F.to_date("t_dat")))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, expected_daily.collect()))

    expected_clean = clean_purchases(everything, mapping)
    assert sorted(map(tuple, ingested.collect()), key=str) == sorted(map(tuple, expected_clean.collect()), key=str)

    train = expected_clean.filter(F.col("t_dat") <= F.lit(PARAMS.train_end)).filter(F.col("customer_idx").isNotNull())
    heavy = train.groupBy("customer_idx").count().filter(F.col("count") > PARAMS.max_transactions)
    kept = train.join(heavy.select("customer_idx"), "customer_idx", "left_anti")
    expected_pop = popularity.popularity_list(kept, PARAMS.popularity_top_n)
    assert sorted(map(tuple, pop.collect())) == sorted(map(tuple, expected_pop.collect()))

    assert [(r["customer_id"], r["n_rows"], r["first_day"]) for r in out.collect()] == [
        ("c5", 4, dt.date(2020, 8, 5))
    ]


def test_request_stream_answers_each_request_once(spark):
    root = tempfile.mkdtemp(prefix="request-test-", dir="/tmp")
    src = os.path.join(root, "src")
    schema = "request_id bigint, customer_id string, top_k int, requested_at timestamp"
    t = dt.datetime(2020, 9, 23, 12, 0)
    # Made-up requests; request 2 arrives again in the second file.
    first = [(1, "c1", 2, t), (2, "nobody", None, t)]
    second = [(2, "nobody", None, t), (3, "c2", 1, t)]
    mapping = spark.createDataFrame([("c1", 1), ("c2", 2)], "customer_id string, customer_idx bigint")
    candidates = spark.createDataFrame([(1, 1, 30), (1, 2, 40), (2, 1, 50)], "customer_idx bigint, rank int, article_id int")
    ranked = spark.createDataFrame([(1, 10, 5), (2, 20, 4)], "rank int, article_id int, n_buyers bigint")
    glob = os.path.join(src, "part*", "*.parquet")

    def run():
        return jobs.answer_request_stream(spark, glob, mapping, candidates, ranked, f"{root}/log", f"{root}/ck", 10)

    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "part0"))
    run()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(src, "part1"))
    got = {r["request_id"]: (r["recommendations"], r["source"]) for r in run().collect()}
    assert got == {1: ([30, 40], "als"), 2: ([10, 20], "popularity_fallback"), 3: ([50], "als")}
