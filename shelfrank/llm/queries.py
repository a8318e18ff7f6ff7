"""The corpus operators over the tables of a data folder.

Each function takes (spark, data_dir) and covers its whole table with the
operators' production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.collocations import mine_collocations
from shelfrank.llm.decontamination import contaminated
from shelfrank.llm.host_reputation import judge_urls, url_parts
from shelfrank.llm.importance import importance_sample
from shelfrank.llm.licences import find_licences
from shelfrank.llm.line_runs import drop_repeated_runs
from shelfrank.llm.main_text import extract_main_text
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_duplicates import near_duplicate_groups
from shelfrank.llm.phrases import drop_earlier_phrases
from shelfrank.llm.quality_rules import rate_documents
from shelfrank.llm.token_alignment import token_groups, with_link_counts
from shelfrank.llm.words import count_words


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers or names: one row per pair."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long line runs that occur earlier in the corpus."""
    return drop_repeated_runs(_table(spark, data_dir, "documents").select("doc_id", "text"))


def importance_sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn in proportion to how much they resemble text labelled as good."""
    scored = importance_sample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.filter("kept").select("doc_id", "log_weight", "priority", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document.

    Sources weigh 1, 2, 3 in turn and are read three times at most.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mix_sources(docs, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return rate_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    The number in a page's path is the id of the document made from it; that
    document's quality label is the page's outcome.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_parts(F.col("url"))[1], r"^/[^/]*/([0-9]{1,18})", 1)
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    labelled = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id", "left")
    return judge_urls(labelled).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents with its family."""
    return find_licences(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in each document.

    The tokenizer files lie in ``tokenizer_dir``, by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    groups = token_groups(_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups"), 256)).otherwise("")
    return with_link_counts(groups.withColumn("groups_sha256", digest).drop("groups"), *files)


def documents_without_earlier_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once windows of 20 words that occur earlier are deleted."""
    kept = drop_earlier_phrases(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language."""
    return mine_collocations(_table(spark, data_dir, "documents"))
