"""Feature tables, rankings and evaluation jobs over a small generated shop, against plain Python."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.plans import evaluation, explore, jobs, quality
from shelfrank.sources import tables

ARTICLES, SHOPPERS, BUYS_ALL, LATECOMERS = range(501, 631), range(50), 50, range(51, 56)
DAYS = {"train": "2020-07-{:02d}", "valid": "2020-08-{:02d}", "test": "2020-09-{:02d}"}


@pytest.fixture(scope="module")
def sales():
    """(split, shopper, article, price): one shopper has bought every article, some first come after training."""
    rng = random.Random(8)
    rows = [("train", BUYS_ALL, a, 1.0) for a in ARTICLES]
    for shopper in SHOPPERS:
        shelf = ARTICLES[:65] if shopper % 2 else ARTICLES[65:]
        rows += [("train", shopper, rng.choice(shelf), rng.randint(1, 9) / 8) for _ in range(rng.randint(1, 30))]
    for split in ("valid", "test"):
        for shopper in (*SHOPPERS[::3], BUYS_ALL, *LATECOMERS):
            rows += [(split, shopper, rng.choice(ARTICLES), 0.5) for _ in range(rng.randint(1, 15))]
    return rows


@pytest.fixture(scope="module")
def shop(spark, sales, tmp_path_factory):
    """The raw tables; a shopper's hexadecimal id sorts like its number."""
    folder = str(tmp_path_factory.mktemp("shop"))
    rng = random.Random(9)
    purchases = [(DAYS[split].format(rng.randint(12, 22)), f"{who:064x}", article, price, 1) for split, who, article, price in sales]
    customers = [(f"{who:064x}", 1.0, None, "ACTIVE", "NONE", None if who % 7 == 0 else 20.0 + who, "x") for who in range(LATECOMERS[-1] + 1)]
    articles = [tuple(a if name == "article_id" else f"kind {a % 4}" if name == "product_group_name" else None for name, _ in tables.ARTICLE_COLUMNS) for a in ARTICLES]
    for name, rows in {"purchases": purchases, "customers": customers, "articles": articles}.items():
        spark.createDataFrame(rows, tables.schema_of(tables.DECLARED[name])).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def bought(sales):
    """Split -> shopper -> articles."""
    found = defaultdict(lambda: defaultdict(set))
    for split, who, article, _ in sales:
        found[split][who].add(article)
    return found


@pytest.fixture(scope="module")
def popular(bought):
    buyers = defaultdict(int)
    for articles in bought["train"].values():
        for article in articles:
            buyers[article] += 1
    return sorted(buyers, key=lambda a: (-buyers[a], a))[:100]


def lists(table):
    """Shopper -> articles in rank order."""
    found = defaultdict(list)
    for row in table.orderBy("customer_idx", "rank").collect():
        found[row.customer_idx].append(row.article_id)
    return found


def mean_metrics(ranked, truth, k):
    """Recall and NDCG; shoppers who are shown no list don't count."""
    recall = ndcg = 0.0
    truth = {who: wanted for who, wanted in truth.items() if ranked.get(who)}
    for who, wanted in truth.items():
        hits = [at for at, article in enumerate(ranked[who][:k], 2) if article in wanted]
        recall += len(hits) / len(wanted)
        ndcg += sum(1 / math.log2(at) for at in hits) / sum(1 / math.log2(at + 2) for at in range(min(k, len(wanted))))
    return pytest.approx((recall / len(truth), ndcg / len(truth)))


@pytest.fixture(scope="module")
def served(spark, shop, popular):
    """The list each shopper is shown: the model's, or the best-sellers."""
    own = lists(jobs.als_candidates_job(spark, shop))
    return {who: own.get(who) or popular for who in range(LATECOMERS[-1] + 1)}


@pytest.mark.parametrize("split", ["valid", "test"])
def test_evaluation_rows(spark, shop, bought, served, split):
    table = jobs.eval_features_job(spark, shop, split)
    truth = bought[split]
    shown = {who: served[who] for who in truth if who != BUYS_ALL}
    assert lists(table.withColumnRenamed("candidate_rank", "rank")) == shown and "label" not in table.columns
    marked = {(r.customer_idx, r.article_id): r.label for r in jobs.eval_labels(spark, shop, split).collect()}
    assert marked == {(who, a): int(a in truth[who]) for who, articles in shown.items() for a in articles}
    answers = evaluation.predictions_with_fallback(spark, shop, split)
    assert lists(answers) == {who: served[who] for who in truth}
    assert {r.customer_idx for r in answers.filter("source = 'popularity'").collect()} == {BUYS_ALL, *LATECOMERS}


def test_comparisons_of_orders_and_segments(spark, shop, bought, popular, served):
    truth = bought["valid"]
    orders = {name: lists(evaluation.rank_by_column(spark, shop, name)) for name in ("als_score", "item_popularity_count")}
    orders["ranker"] = lists(jobs.ranker_job(spark, shop))
    assert {who: sorted(found) for who, found in orders["ranker"].items()} == {who: sorted(found) for who, found in orders["als_score"].items()}
    compared = evaluation.ranking_order_compare(spark, shop).collect()
    assert {(r.ordering, r.k) for r in compared} == {(name, k) for name in orders for k in (10, 100)}
    for row in compared:
        assert (row.recall, row.ndcg) == mean_metrics(orders[row.ordering], truth, row.k)

    models = {"popularity": dict.fromkeys(served, popular), "als": served, "ranker": orders["ranker"]}
    segments = evaluation.segmented_eval_job(spark, shop).collect()
    assert len(segments) == 10
    for row in segments:
        listed = models[row.model]
        members = {who: wanted for who, wanted in bought[row.split].items() if who in listed and (who in LATECOMERS) == (row.segment == "cold")}
        assert row.n_users == len(members) and (row.recall, row.ndcg) == mean_metrics(listed, members, 10)


def test_confidence_weights(spark, shop, bought, served):
    rows = evaluation.als_alpha_sweep(spark, shop, (15, 40)).collect()
    warm = {who: wanted for who, wanted in bought["valid"].items() if who in SHOPPERS}
    for row in rows:
        if row.alpha == 40:
            assert row.n_users == len(warm) and (row.recall, row.ndcg) == mean_metrics(served, warm, row.k)
    widest = {r.alpha: r.recall for r in rows if r.k == 100}
    best = min(widest, key=lambda alpha: (-widest[alpha], alpha))
    assert {r.alpha for r in rows if r.is_best} == {best} and len(rows) == 4


def test_learning_rates(spark, shop):
    rows = evaluation.ranker_learning_rate_sweep(spark, shop, (0.05, 0.1)).collect()
    assert [r.learning_rate for r in rows] == [0.05, 0.1]
    assert all(1 <= r.best_iteration <= 500 and len(set(r.top_features)) == 5 for r in rows)


def test_estimates_and_summary_of_the_log(spark, shop, sales):
    buyers, prices = defaultdict(set), defaultdict(list)
    for _, who, article, price in sales:
        buyers[article].add(who)
        prices[f"kind {article % 4}"].append(price)
    estimates = {r.article_id: r for r in quality.approx_distinct_buyers(spark, shop).collect()}
    assert {a: r.n_buyers_approx for a, r in estimates.items()} == {a: pytest.approx(len(who), rel=0.06) for a, who in buyers.items()}
    assert sum(r.n_rows for r in estimates.values()) == len(sales)
    for row in quality.approx_price_quantiles(spark, shop).collect():
        found = sorted(prices[row.product_group_name])
        assert row.n == len(found)
        assert [row.p25, row.p50, row.p75, row.p90] == [found[math.ceil(q * len(found)) - 1] for q in (0.25, 0.5, 0.75, 0.9)]
    row = explore.describe_columns(spark, shop).filter(F.col("column_name") == "price").first()
    every = [price for *_, price in sales]
    assert (row["count"], row.null_count, row.min, row.max) == (len(every), 0, min(every), max(every))
    assert (row["mean"], row["std"]) == pytest.approx((np.mean(every), np.std(every, ddof=1)))
