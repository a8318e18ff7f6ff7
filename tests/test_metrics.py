"""Ranking metrics against a plain computation over generated lists."""

import math
import random

import pytest

from shelfrank.operators import metrics

KS = [1, 3, 8]


@pytest.fixture(scope="module")
def shop():
    """Ranked lists and purchases of 60 shoppers; some lack a list, some bought nothing."""
    rng = random.Random(11)
    ranked = {u: rng.sample(range(500, 540), rng.randint(1, 12)) for u in range(60) if u % 7}
    bought = {u: set(rng.sample(range(500, 540), rng.randint(1, 9))) for u in range(60) if u % 5}
    return ranked, bought


@pytest.fixture(scope="module")
def tables(spark, shop):
    ranked, bought = shop
    lists = [(u, place, a) for u, articles in ranked.items() for place, a in enumerate(articles, 1)]
    pairs = [(u, a) for u, articles in bought.items() for a in articles]
    return (
        spark.createDataFrame(lists, "customer_idx bigint, rank int, article_id int"),
        spark.createDataFrame(pairs, "customer_idx bigint, article_id int"),
    )


def plain(shop, k):
    """recall and ndcg per shopper who has both a list and purchases."""
    ranked, bought = shop
    result = {}
    for u in ranked.keys() & bought.keys():
        gains = [1 / math.log2(place + 1) for place, a in enumerate(ranked[u][:k], 1) if a in bought[u]]
        ideal = sum(1 / math.log2(place + 1) for place in range(1, min(k, len(bought[u])) + 1))
        result[u] = (len(gains) / len(bought[u]), sum(gains) / ideal)
    return result


def test_every_shopper_and_cutoff(tables, shop):
    found = metrics.per_user_metrics(*tables, KS).collect()
    assert len(found) == len(KS) * len(plain(shop, 1))
    for row in found:
        assert (row["recall"], row["ndcg"]) == pytest.approx(plain(shop, row["k"])[row["customer_idx"]])


def test_means_over_all_and_by_segment(spark, tables, shop):
    for row in metrics.evaluate(*tables, KS).collect():
        scores = list(plain(shop, row["k"]).values())
        assert row["n_users"] == len(scores)
        assert row["recall"] == pytest.approx(sum(r for r, _ in scores) / len(scores))
        assert row["ndcg"] == pytest.approx(sum(n for _, n in scores) / len(scores))
    new = {u for u in range(60) if u % 4 == 1}
    cold = spark.createDataFrame([(u,) for u in new], "customer_idx bigint")
    for row in metrics.evaluate_by_segment(*tables, cold, 3).collect():
        scores = [r for u, (r, _) in plain(shop, 3).items() if (u in new) == (row["segment"] == "cold")]
        assert row["recall"] == pytest.approx(sum(scores) / len(scores))


def test_without_any_purchase_all_rows_are_zero(tables):
    lists, pairs = tables
    assert {(r["k"], r["recall"], r["n_users"]) for r in metrics.evaluate(lists, pairs.limit(0), KS).collect()} == {(k, 0.0, 0) for k in KS}


def test_shoppers_left_without_a_list(tables, shop):
    ranked, bought = shop
    assert {r[0] for r in metrics.missing_predictions(*tables).collect()} == bought.keys() - ranked.keys()


def test_truth_is_a_set_of_known_shoppers(spark):
    rng = random.Random(12)
    rows = [(rng.choice([None, 3, 4, 5]), rng.randint(70, 74)) for _ in range(80)]
    found = metrics.ground_truth(spark.createDataFrame(rows, "customer_idx bigint, article_id int")).collect()
    assert sorted(map(tuple, found)) == sorted({r for r in rows if r[0] is not None})
