"""Re-ranker on built feature rows: candidate sets kept, ranks dense, importances complete."""

import random

import numpy as np
import pytest

from shelfrank.operators import boosting, ranker
from shelfrank.operators.features import FEATURE_COLUMNS

SCHEMA = (
    "customer_idx bigint, article_id int, candidate_rank int, label int, user_total_purchases bigint, "
    "user_unique_articles bigint, user_avg_price double, user_days_since_last_purchase int, "
    "user_favorite_product_group string, item_popularity_count bigint, item_avg_price double, "
    "item_price_volatility double, item_days_since_first_sale int, item_age_bucket_affinity double, age tinyint, "
    "product_group_name string, als_score float, same_product_group_as_history boolean, "
    "price_diff_from_user_avg double, user_age_diff_from_item_typical_buyer double, is_cold_user boolean, "
    "is_cold_item boolean"
)


def rows(n_users, seed):
    rng = random.Random(seed)
    out = []
    for u in range(n_users):
        cold = u % 5 == 0
        for r in range(1, 11):
            pop = rng.randint(0, 50)
            label = 1 if rng.random() < pop / 100 else 0
            out.append((
                u, 1000 + r, r, label,
                None if cold else 10, None if cold else 8, None if cold else 0.02, None if cold else 3,
                None if cold else rng.choice(["Upper body", "Shoes", None]),
                pop, 0.02, None if r == 3 else 0.001, 100, None if r == 4 else 30.0, 30,
                "Upper body", None if cold else rng.random(), None if cold else rng.random() < 0.5,
                0.0, 1.0, cold, False,
            ))
    return out


def test_ranker_keeps_candidates_and_ranks(spark, tmp_path):
    train = spark.createDataFrame(rows(40, 1), SCHEMA).drop("candidate_rank")
    stop = spark.createDataFrame(rows(10, 2), SCHEMA)
    [(model, fit)] = ranker.fit_rankers(train, stop, [0.1], max_rounds=5, depth=3)
    evalrows = spark.createDataFrame(rows(12, 3), SCHEMA).drop("label")
    ranked = ranker.rank_by_score(ranker.score_rows(model, evalrows)).collect()
    by_user = {}
    for r in ranked:
        by_user.setdefault(r["customer_idx"], []).append(r)
    assert len(by_user) == 12
    for items in by_user.values():
        assert sorted(r["rank"] for r in items) == list(range(1, 11))
        assert {r["article_id"] for r in items} == set(range(1001, 1011))
        ordered = sorted(items, key=lambda r: r["rank"])
        assert all(a["score"] >= b["score"] for a, b in zip(ordered, ordered[1:]))
    importance = ranker.feature_importance(model, spark).collect()
    assert sorted(r["feature"] for r in importance) == sorted(ranker.RANKER_FEATURES)
    assert [r["position"] for r in importance] == list(range(1, 15))
    assert all(r["importance"] >= 0 for r in importance)
    assert len(fit.losses) == len(fit.trees) == 5
    assert len(model.trees) == fit.losses.index(min(fit.losses)) + 1
    model.save(spark, f"{tmp_path}/model")
    loaded = ranker.RankerModel.load(spark, f"{tmp_path}/model")
    assert ranker.rank_by_score(ranker.score_rows(loaded, evalrows)).collect() == ranked


def test_pairwise_slopes_equal_those_of_all_pairs():
    rng = np.random.default_rng(2)
    begins, label, score = np.array([0, 7, 8, 20]), rng.random(25) < 0.4, rng.normal(size=25)

    def loss(score):
        total = 0.0
        for rows in np.split(np.arange(25), begins[1:]):
            pairs = [np.exp(score[b] - score[a]) for a in rows if label[a] for b in rows if not label[b]]
            total += np.log(np.mean(pairs)) if pairs else 0.0
        return total

    gradient, _, losses = boosting.slopes(boosting.ORDER, score, label, begins)
    assert losses.sum() == pytest.approx(loss(score))
    steps = 1e-6 * np.eye(25)
    assert gradient == pytest.approx([(loss(score + step) - loss(score - step)) / 2e-6 for step in steps], abs=1e-6)


@pytest.mark.parametrize("objective", [boosting.ORDER, boosting.LABEL])
def test_blocks_and_common_passes_change_nothing(spark, monkeypatch, objective):
    monkeypatch.setattr(boosting, "SETTLE_ROUNDS", 3)
    train, stop = spark.createDataFrame(rows(60, 1), SCHEMA), spark.createDataFrame(rows(30, 2), SCHEMA)
    alone = [ranker.fit_rankers(train, stop, [rate], max_rounds=5, depth=2, objective=objective)[0][1] for rate in (0.1, 0.3)]
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    together = [fit for _, fit in ranker.fit_rankers(train, stop, [0.1, 0.3], max_rounds=5, depth=2, objective=objective)]
    for one, other in zip(alone, together, strict=True):
        assert one.losses == pytest.approx(other.losses)
        assert len(one.losses) == 5 and one.losses[-1] < one.losses[0]


def test_gradients_are_computed_once_per_tree(monkeypatch):
    rng = np.random.default_rng(3)
    block = boosting.Block(rng.integers(0, 9, (40, 3)).astype(np.uint8), rng.random(40) < 0.4, np.arange(0, 40, 8), np.zeros((2, 40)))
    computed, slopes = [], boosting.slopes
    monkeypatch.setattr(boosting, "slopes", lambda *args: computed.append(args[1]) or slopes(*args))
    trees, _ = boosting.grow_trees(block, lambda rows, last: boosting._sloped(rows, boosting.ORDER, last), boosting._histograms, [0.1, 0.3], 5, 3, 3)
    assert len(computed) == 2 * 5
    for k, own in enumerate(trees):
        assert computed[8 + k] == pytest.approx(sum(tree.values[tree.leaves(block.x)] for tree in own[:4]))


def test_patience_reads_past_a_dip():
    dips_twice = [0.9, 0.5, 0.6, 0.7, 0.4, 0.45, 0.5, 0.55, 0.1]
    assert boosting.best_round(dips_twice, 1) == (2, True)
    assert boosting.best_round(dips_twice, 4) == (9, False)
    assert boosting.best_round(dips_twice, 3) == (5, True)


def test_ranker_input_shapes_columns(spark):
    table = spark.createDataFrame(rows(3, 4), SCHEMA).drop("candidate_rank")
    out = ranker.ranker_input(table)
    types = dict(out.dtypes)
    assert types["is_cold_user"] == "tinyint" and types["is_cold_item"] == "tinyint"
    got = out.collect()
    assert all(r["user_favorite_product_group"] is not None for r in got)
    assert [r["customer_idx"] for r in got] == sorted(r["customer_idx"] for r in got)
    assert set(FEATURE_COLUMNS) <= set(out.columns)
