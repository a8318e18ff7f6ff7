"""Deleting phrases that occur earlier, against a plain scan of all windows."""

import random

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import phrases
from shelfrank.llm.phrases import drop_earlier_phrases


def plain_scan(texts, width):
    seen, kept = set(), {}
    for k, text in texts:
        words = (text or "").split(" ") if text else []
        gone = set()
        for begin in range(len(words) - width + 1):
            window = tuple(words[begin : begin + width])
            if window in seen:
                gone.update(range(begin, begin + width))
            seen.add(window)
        kept[k] = " ".join(word for at, word in enumerate(words) if at not in gone)
    return kept


@pytest.mark.parametrize(("width", "shard"), [(20, phrases.SHARD_STRETCHES), (6, 5)])
def test_equals_a_plain_scan(spark, monkeypatch, width, shard):
    monkeypatch.setattr(phrases, "SHARD_STRETCHES", shard)
    rng = random.Random(width)
    pool = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(5, 60))] for _ in range(12)]
    header = [f"h{k}" for k in range(width // 2 + 1)]
    texts = [(k, " ".join(header + sum(rng.choices(pool, k=rng.randint(0, 5)), []) + [f"own{k}"])) for k in range(60)]
    texts += [(100, texts[7][1]), (101, texts[7][1]), (102, "a " * 70 + "a"), (103, "b c " * 40 + "b"), (104, None), (105, ""), (106, "short text"), (107, "short text")]
    texts += [(108, " ".join(f"w{k % 991} of{k}" for k in range(20_000))), (109, " ".join(f"w{k % 991} of{k}" for k in range(15_000)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("begin", F.lit(1)).withColumn("id", F.lit("x"))
    found = {r.doc_id: r for r in drop_earlier_phrases(docs, width=width).collect()}
    wanted = plain_scan(texts, width)
    assert {k: row.kept_text for k, row in found.items()} == wanted
    assert all(row.n_words - row.n_removed == len(row.kept_text.split()) for row in found.values())


def test_repeated_rows_and_rows_without_an_id(spark):
    text = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text.replace(" ", "\t\n"))], "doc_id long, text string")
    rows = drop_earlier_phrases(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert drop_earlier_phrases(docs.limit(0)).count() == 0
