"""State that outlives a session: streams resume and answers follow the published version."""

import pytest
from pyspark.sql import functions as F

from shelfrank.plans import jobs
from shelfrank.plans import pipeline as pipeline_module
from shelfrank.streaming import queries


def test_stream_resumes_in_a_fresh_pipeline(spark, sf001, tmp_path):
    folder, state = tmp_path / "raw", str(tmp_path / "state")
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    purchases.filter("t_dat < '2020-01-01'").write.parquet(f"{folder}/purchases.parquet")
    queries.daily_volume_stream(spark, str(folder), state)
    pipeline_module._PIPELINES.clear()  # nothing of the first run is known but its state folder
    purchases.filter("t_dat >= '2020-01-01'").write.mode("append").parquet(f"{folder}/purchases.parquet")
    volume = queries.daily_volume_stream(spark, str(folder), state)
    assert volume.agg(F.sum(volume.columns[1])).first()[0] == purchases.count()


def test_new_raw_files_are_noticed(spark, sf001, tmp_path):
    customers = spark.read.parquet(f"{sf001}/customers.parquet")
    customers.limit(10).write.parquet(f"{tmp_path}/customers.parquet")
    assert jobs.customer_id_mapping(spark, str(tmp_path)).count() == 10
    customers.limit(25).write.mode("overwrite").parquet(f"{tmp_path}/customers.parquet")
    assert jobs.customer_id_mapping(spark, str(tmp_path)).count() == 25
