"""Popularity list, factor-model candidates and batch answers over a generated purchase log."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shelfrank.operators import alternating, factors, popularity, serving
from shelfrank.params import Params

SETTINGS = Params(als_factors=5, als_iterations=4)


@pytest.fixture(scope="module")
def log():
    """Shoppers prefer articles of their own half of the shelf; some buy one article many times."""
    rng = random.Random(21)
    rows = []
    for shopper in range(30):
        shelf = range(7000, 7015) if shopper % 2 else range(7015, 7030)
        for article in rng.sample(shelf, rng.randint(2, 8)):
            rows += [(shopper, article)] * rng.choice((1, 1, 2, 9))
    return rows


@pytest.fixture(scope="module")
def train(spark, log):
    return spark.createDataFrame(log, "customer_idx bigint, article_id int").cache()


@pytest.fixture(scope="module")
def model(train):
    return factors.fit_factors(train, SETTINGS)


@pytest.fixture(scope="module")
def dot_products(model):
    side = defaultdict(dict)
    for row in factors.factor_vectors(model).collect():
        side[row["side"]][row["id"]] = np.array(row["factors"], float)
    return {(u, a): float(x @ y) for u, x in side["customer"].items() for a, y in side["article"].items()}


def by_buyers(log):
    buyers = defaultdict(set)
    for shopper, article in log:
        buyers[article].add(shopper)
    return sorted(((len(who), article) for article, who in buyers.items()), key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("length", [1, 6, 1000])
def test_popularity_counts_buyers_not_rows(train, log, length):
    found = popularity.popularity_list(train, length).orderBy("rank").collect()
    assert [(r["n_buyers"], r["article_id"]) for r in found] == by_buyers(log)[:length]
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))


def test_everyone_gets_the_popularity_list(spark, train, log):
    recommender = popularity.PopularityRecommender(12)
    with pytest.raises(RuntimeError):
        recommender.recommend(4)
    guests = spark.createDataFrame([(900 + i % 3,) for i in range(9)], "customer_idx bigint")
    found = recommender.fit(train).recommend_for_users(guests, 4).collect()
    first = [article for _, article in by_buyers(log)[:4]]
    assert sorted((r["customer_idx"], r["rank"], r["article_id"]) for r in found) == [(g, i + 1, a) for g in (900, 901, 902) for i, a in enumerate(first)]


@pytest.mark.parametrize("k", [4, 500])
def test_candidates_are_the_best_unbought(train, model, log, dot_products, k):
    bought, found = set(log), defaultdict(list)
    for row in factors.unbought_top_k(model, train, k).orderBy("customer_idx", "rank").collect():
        found[row["customer_idx"]].append(row)
    for shopper in {u for u, _ in log}:
        left = sorted((-score, a) for (u, a), score in dot_products.items() if u == shopper and (u, a) not in bought)
        assert [r["als_score"] for r in found[shopper]] == pytest.approx([-s for s, _ in left[:k]], rel=1e-3, abs=1e-4)
        assert not {(shopper, r["article_id"]) for r in found[shopper]} & bought
        assert [r["rank"] for r in found[shopper]] == list(range(1, len(left[:k]) + 1))


def test_every_iteration_of_the_fit_lets_go_of_the_one_before(monkeypatch, train):
    """Without a checkpoint the next iteration still needs the shuffle files of the last."""
    fits = []

    class Recorded(factors.ALS):
        def fit(self, dataset, params=None):
            fits.append(self.getCheckpointInterval())
            return super().fit(dataset, params)

    monkeypatch.setattr(factors, "ALS", Recorded)
    factors.fit_factors(train, Params(als_factors=2, als_iterations=2))
    assert fits == [1]


@pytest.mark.parametrize("alpha", [40.0, 0.5])
def test_fit_equals_iterations_that_shuffle_the_vectors(monkeypatch, spark, train, log, alpha):
    """Spark's own iterations shuffle every vector several times; here it only draws the first vectors."""
    iterations, given = [], []

    class Recorded(factors.ALS):
        def fit(self, dataset, params=None):
            iterations.append(self.getMaxIter())
            given.append((self, dataset))
            return super().fit(dataset, params)

    monkeypatch.setattr(factors, "ALS", Recorded)
    settings = Params(als_factors=5, als_iterations=3, als_alpha=alpha)
    found = factors.fit_factors(train, settings).als
    assert iterations == [0]
    als, ratings = given[0]
    expected = als.copy().setMaxIter(3).setAlpha(alpha).setRegParam(settings.als_regularization).fit(ratings)
    for side in ("userFactors", "itemFactors"):
        ours, theirs = ({r["id"]: r["features"] for r in getattr(model, side).collect()} for model in (found, expected))
        assert ours.keys() == theirs.keys()
        assert all(ours[i] == pytest.approx(theirs[i], rel=1e-4, abs=1e-5) for i in theirs)


def test_vectors_of_owners_with_few_many_and_very_many_ratings(monkeypatch):
    monkeypatch.setattr(alternating, "RATINGS_AT_ONCE", 7)
    rng = np.random.default_rng(24)
    sizes, vectors = [1, 2, 2, 3, 4, 30, 1], rng.normal(size=(40, 4)).astype(np.float32)
    owners = np.repeat(np.arange(7) * 3, sizes)
    place, counts = rng.integers(0, 40, len(owners)), rng.integers(1, 5, len(owners)).astype(np.float32)
    exact = vectors.astype(float)
    for alpha, regularization in ((40.0, 0.05), (0.0, 0.05), (2.0, 0.0)):
        ids, found = alternating.solved(owners, place, counts, vectors, exact.T @ exact, alpha, regularization)
        assert ids.tolist() == [0, 3, 6, 9, 12, 15, 18]
        for owner, x, n in zip(ids, found, sizes, strict=True):
            y, c = exact[place[owners == owner]], alpha * counts[owners == owner]
            left = exact.T @ exact + y.T @ np.diag(c) @ y + regularization * n * np.eye(4)
            assert x == pytest.approx(np.linalg.solve(left, y.T @ (1 + c)), rel=1e-4, abs=1e-5)


def test_candidates_of_a_catalogue_dealt_over_tasks(monkeypatch, train, model, log, dot_products):
    """Blocks, and lists merged from several tasks, give the same lists as all articles at once."""
    for name, size in {"ITEMS_PER_PASS": 8, "ITEMS_PER_BLOCK": 5, "ITEMS_AT_ONCE": 13}.items():
        monkeypatch.setattr(factors, name, size)
    bought, found = set(log), defaultdict(list)
    for row in factors.unbought_top_k(model, train, 4).orderBy("customer_idx", "rank").collect():
        found[row["customer_idx"]].append(row["article_id"])
    for shopper in {u for u, _ in log}:
        left = sorted((-score, a) for (u, a), score in dot_products.items() if u == shopper and (u, a) not in bought)
        assert found[shopper] == [a for _, a in left[:4]]


def test_best_of_a_block_keeps_only_the_best_of_many():
    rng = np.random.default_rng(23)
    users, vectors = rng.normal(size=(5, 3)).astype(np.float32), rng.normal(size=(900, 3)).astype(np.float32)
    bought = [[4, 7], [], [899], [0, 1, 2], []]
    ids = np.arange(900, dtype=np.int32)
    flat = np.array([a for own in bought for a in own], np.int32)
    block = factors._BestOfBlock(np.arange(5).tobytes(), users.tobytes(), np.array([*map(len, bought)], np.int32).tobytes(), flat.tobytes(), 6)
    block.expect(ids[:50], vectors[:50])
    for start in range(0, 900, 50):
        block.add(ids[start : start + 50], vectors[start : start + 50])
    assert sum(len(part[0]) for part in block.found) <= 3 * 6 * 5 + 50 * 5
    for shopper, row in enumerate(block.lists().to_pylist()):
        scores = vectors @ users[shopper]
        assert [x["article_id"] for x in row["top"]] == [a for a in np.argsort(-scores) if a not in bought[shopper]][:6]


def test_pair_scores(spark, model, dot_products):
    asked = [*random.Random(22).sample(sorted(dot_products), 50), (4, 1), (77, 7001), (None, 7001)]
    for row in factors.score_pairs(model, spark.createDataFrame(asked, "customer_idx bigint, article_id int")).collect():
        expected = dot_products.get((row["customer_idx"], row["article_id"]))
        assert row["score"] is None if expected is None else row["score"] == pytest.approx(expected, rel=1e-3, abs=1e-4)


def test_requests_of_known_and_unknown_customers(spark, train, model):
    """Customer ids are made up for the test."""
    candidates = factors.unbought_top_k(model, train, 6)
    popular = popularity.popularity_list(train, 9)
    ids = spark.createDataFrame([(f"shopper-{i}", i) for i in range(30)], "customer_id string, customer_idx bigint")
    asked = [(i, f"shopper-{i}" if i % 3 else f"guest-{i}", (None, 2, 50)[i % 2 + i % 5 // 4]) for i in range(30)]
    answers = serving.answer_requests(spark.createDataFrame(asked * 2, "request_id bigint, customer_id string, top_k int"), ids, candidates, popular, 5)
    own = defaultdict(list)
    for row in candidates.orderBy("rank").collect():
        own[row["customer_idx"]].append(row["article_id"])
    fallback = [r["article_id"] for r in popular.orderBy("rank").collect()]
    found = {r["request_id"]: (r["source"], r["recommendations"]) for r in answers.collect()}
    assert answers.count() == len(asked)
    assert found == {i: ("als", own[i][: k or 5]) if i % 3 else ("popularity_fallback", fallback[: k or 5]) for i, _, k in asked}


def test_malformed_ids_are_quarantined(spark):
    """Ids are made up for the test."""
    ok = "0123456789abcdef" * 4
    kinds = {ok: None, f"{ok} ": "space", ok.upper(): "case", ok[1:]: "format", f"{ok}\n": "space", "g" * 64: "format"}
    bad, good = serving.quarantine_requests(spark.createDataFrame(list(enumerate(kinds)), "request_id bigint, customer_id string"))
    assert {r["customer_id"] for r in good.collect()} == {ok}
    assert {r["customer_id"] for r in bad.collect()} == kinds.keys() - {ok}
