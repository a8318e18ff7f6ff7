"""Every corpus operator takes nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm.decontamination import contaminated
from shelfrank.llm.host_reputation import judge_urls
from shelfrank.llm.importance import importance_sample
from shelfrank.llm.licences import find_licences
from shelfrank.llm.line_runs import drop_repeated_runs
from shelfrank.llm.main_text import extract_main_text
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_duplicates import near_duplicate_groups
from shelfrank.llm.quality_rules import rate_documents
from shelfrank.llm.revisits import resolve_revisits

LONG = " ".join(f"word{i % 997} of{i}" for i in range(30_000))
ROWS = [
    (1, "A plain sentence stands here, and it has some words.\nA second line follows it.", "a"),
    (1, "A plain sentence stands here, and it has some words.\nA second line follows it.", "a"),
    (2, None, "b"),
    (3, "", None),
    (4, " \t\n\n ", "b"),
    (5, LONG, None),
    (None, "A text without an id.", "a"),
    (6, "A plain sentence stands here, and it has some words.\nA second line follows it.", ""),
]
CLASHING = "id n a b label run kept window place words bucket size band shingles taken weight quality url good html part whole draw".split()


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    for name in CLASHING:
        rows = rows.withColumn(name, F.lit(1))
    return rows


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (5, 1), (2, 0), (None, 1), (4, None)], "doc_id long, quality int")


def _per_document(labels):
    return {
        "importance": lambda d: importance_sample(d, labels),
        "line_runs": lambda d: drop_repeated_runs(d),
        "near_duplicates": lambda d: near_duplicate_groups(d),
        "quality_rules": lambda d: rate_documents(d),
        "mixing": lambda d: mix_sources(d.withColumn("size", F.length("text")), "size"),
        "main_text": lambda d: extract_main_text(d.drop("html").withColumnRenamed("text", "html")),
        "host_reputation": lambda d: judge_urls(d.drop("url").withColumnRenamed("text", "url")),
    }


@pytest.mark.parametrize("name", list(_per_document(None)))
def test_every_row_gets_a_result(documents, labels, name):
    operator = _per_document(labels)[name]
    assert operator(documents).count() == len(ROWS)
    assert operator(documents.limit(0)).count() == 0


def test_searches_find_nothing_in_odd_rows(documents, spark):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "too short"), (None, "one two three four five six seven")], "item_id long, text string")
    assert contaminated(documents, items).count() == 0
    assert contaminated(documents.limit(0), items.limit(0)).count() == 0
    assert find_licences(documents).count() == 0
    assert find_licences(documents.limit(0)).count() == 0


def test_revisits_of_odd_rows(spark):
    columns = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"
    rows = spark.createDataFrame([(1, None, None, "revisit", None, None, None), (2, "x", None, "response", 200, {"A": "1", "a": "2"}, "d"), (3, "x", None, "revisit", 304, {}, None)], columns)
    assert {r.record_id: r.resolution for r in resolve_revisits(rows).collect()} == {1: "missing", 3: "missing"}
    assert resolve_revisits(rows.limit(0)).count() == 0


def test_pipeline_on_odd_rows(spark, documents, labels, tmp_path):
    docs = documents.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").cast("long").alias("n_chars"))
    for k, table in enumerate((docs, docs.limit(0))):
        folder = f"{tmp_path}/{k}"
        table.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, "none of these words occur in the documents")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert set(docs.columns) <= set(result.columns)
        assert result.filter("text is null or text = ''").count() == 0


def test_pipeline_removes_what_is_planted(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))
    item = "how many " + prose(25)
    texts = {k: prose(120) for k in range(60)}
    copies = {100: texts[3], 101: texts[4] + " more", 102: prose(30) + " " + item + " " + prose(30)}
    rows = [(k, text, "en", "web", len(text)) for k, text in (texts | copies).items()]
    rows += [rows[0], (None, texts[5], "en", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in once.collect()) == [*range(60), 102]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, once, str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == list(range(60))
