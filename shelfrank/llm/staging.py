"""Intermediate tables of the corpus operators.

They are Parquet files under the session's shared checkpoint folder: written
once, read by every later step, and still there when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.workspace import Stages, checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a fresh table and return a scan of it."""
    spark = df.sparkSession
    return Stages(spark, checkpoint_root(spark)).table(name, lambda: df)
