"""From raw documents to a training mix, in five stages.

Low-quality documents go, repeated passages are cut to their first copy, one
document of each group of near-duplicates stays, documents with benchmark
items go, and the sources are mixed to their target weights.

``STAGES`` lists (name, function); a function takes (spark, docs, data_dir) and
returns the documents that the next stage reads.  ``run`` applies them to the
documents table of a data folder and writes the result of each stage under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import contaminated
from shelfrank.llm.importance import importance_sample
from shelfrank.llm.line_runs import drop_repeated_runs
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_duplicates import near_duplicate_groups
from shelfrank.llm.staging import written
from shelfrank.llm.words import count_words


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that read like those labelled as good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return importance_sample(docs, labels).filter("kept").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of long line runs, and documents that hold nothing else."""
    left = drop_repeated_runs(docs).filter((F.col("n_removed_lines") == 0) | (count_words(F.col("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, of repeated rows any."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicate_groups(rows, id_col="_row").select("_row", "group_id")
    named = groups.join(rows.select("_row", "doc_id").hint("merge"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = named.groupBy("group_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say how often the training mix takes each document; those it doesn't take go."""
    sized = docs.withColumn("size", count_words(F.col("text")))
    return mix_sources(sized, "size").filter("repeats > 0")


STAGES = [
    ("quality", keep_good_text),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
