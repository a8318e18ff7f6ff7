"""Page, url, archive and mixing operators."""

import random

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.example_pages import example_page
from shelfrank.llm.host_reputation import host_reputation, judge_urls
from shelfrank.llm.main_text import block_features, main_texts, score_blocks, trained_model
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.page_blocks import text_blocks
from shelfrank.llm.revisits import canonical_url, resolve_revisits


def test_blocks_of_loose_markup():
    page = "<title>no</title><p>One &amp two<br>three<p><b>four<div>five</div><ul><li>a<li>b <i>c</i></ul><!-- <p>no --><script>'</p>'</script>&lt;end<x"
    assert [b.text for b in text_blocks(page)] == ["One & two three", "four", "five", "a", "b c", "<end"]


def test_labeller_on_unseen_pages():
    model, draw, right, n = trained_model(), random.Random(1234), 0, 0
    for _ in range(200):
        before, article, after = example_page(draw)
        blocks = text_blocks(before + article + after)
        first, last = len(text_blocks(before)), len(text_blocks(before + article))
        scores = score_blocks(model, block_features(blocks), [len(blocks)]) if blocks else []
        right += sum((s > 0) == (first <= k < last) for k, s in enumerate(scores))
        n += len(blocks)
    assert right / n > 0.98
    page = "<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>First words.</p><p>More of it.</p></article><footer>© me</footer></body>"
    assert main_texts([page, None, ""], model) == ["Title\n\nFirst words.\n\nMore of it.", "", ""]


def test_urls(spark):
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "https://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "https://b.com?q=/de/": ("b.com", "", None, "allow"),
        "b.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, None) for u in urls], "url string, good int")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()} == urls


def test_reputation_shrinks_towards_the_domain(spark):
    outcomes = [(f"h{i}.good.net", int(j > 0)) for i in range(10) for j in range(10)] + [("bad.poor.net", 0)] * 40 + [("new.poor.net", None), ("new.good.net", None)]
    rates = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, good int")).collect()}
    assert rates["bad.poor.net"].highest_rate < 0.2
    assert rates["new.poor.net"].good_rate < 0.5 < rates["new.good.net"].good_rate
    assert rates["bad.poor.net"].good_rate < rates["new.poor.net"].good_rate


def test_mix_fills_capped_sources_and_shares_the_rest(spark):
    sizes = {None: 10, "a": 60, "b": 5, "c": 400}
    rows = [(k, source, 1) for k, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    # Weights a 1, b 2, c 3, null 1: b stops at 15 and null at 30; 430 remain for a and c as 1 to 3.
    found = mix_sources(docs, "size").groupBy("source").agg(F.first("target").alias("target"), F.sum("repeats").alias("taken"), F.max("repeats").alias("most")).collect()
    assert {r.source: round(r.target, 6) for r in found} == {None: 30.0, "a": 107.5, "b": 15.0, "c": 322.5}
    assert all(r.taken == pytest.approx(r.target, abs=1.5) and r.most <= 3 for r in found)


def test_revisits_take_the_latest_earlier_response(spark):
    rng = random.Random(8)
    rows = []
    for k in range(300):
        kind = rng.choice(("response", "revisit"))
        day, month = rng.randint(1, 28), rng.randint(1, 6)
        headers = {"ETag": rng.choice("ab"), "Content-Length": str(k), "Date": str(k)}
        rows.append((k, rng.choice(("http://www.x.org/p/", "https://x.org/p#f", "http://x.org/q?utm_source=1")), f"2024-{month:02}-{day:02}", kind, 200, headers, f"body{k}"))
    captures = spark.createDataFrame(rows, "record_id long, url string, day string, kind string, status int, headers map<string,string>, payload_digest string")
    found = {r.record_id: r for r in resolve_revisits(captures.withColumn("captured_at", F.to_timestamp("day"))).collect()}
    page = lambda url: url.split("//")[1].removeprefix("www.")[:7]
    for k, url, day, kind, _, headers, _ in rows:
        if kind == "revisit":
            earlier = max(((r[2], r[0]) for r in rows if r[3] == "response" and page(r[1]) == page(url) and r[2] < day), default=None)
            got = found[k]
            assert got.response_id == (earlier and earlier[1])
            if earlier and rows[earlier[1]][5]["ETag"] == headers["ETag"]:
                assert got.resolution == "resolved" and got.payload_digest == f"body{earlier[1]}"
                assert got.headers == {"etag": headers["ETag"], "content-length": str(earlier[1]), "date": str(k)}
            else:
                assert got.resolution == ("changed" if earlier else "missing") and got.payload_digest is None


def test_canonical_urls(spark):
    same = ["http://www.X.org:80/a/", "https://x.org/a?utm_source=b", "x.org/a#c"]
    assert {r[0] for r in spark.createDataFrame([(u,) for u in same], "u string").select(canonical_url(F.col("u"))).collect()} == {"x.org/a"}


def test_no_page_loses_its_text():
    assert [b.text for b in text_blocks("<html><head><title>no</title><meta charset=x><body><p>One.<p>Two.")] == ["One.", "Two."]
    assert [b.text for b in text_blocks("<p>One.</p><svg><path d=x><p>Two.</p><div>Three.</div><svg><text>no</text></svg>")] == ["One.", "Two.", "Three."]
    assert [b.text for b in text_blocks("<p>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><noscript><p>no</p></noscript>")] == ["As x=2 holds."]
    assert [b.text for b in text_blocks("<div><iframe src=x><p>One.</div>")] == ["One."]
