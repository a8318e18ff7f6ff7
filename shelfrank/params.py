"""Settings shared by the recommender jobs.

One frozen dataclass instead of a configuration file: every job takes a
``Params`` and the defaults below are the production settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    # Date split: train is t_dat <= train_end, valid is (train_end, valid_end],
    # test is (valid_end, test_end]; later rows are dropped.
    train_end: dt.date = dt.date(2020, 8, 11)
    valid_end: dt.date = dt.date(2020, 9, 1)
    test_end: dt.date = dt.date(2020, 9, 22)
    # Customers with more train rows than this are removed from train only.
    max_transactions: int = 500

    # Popularity fallback list length and model candidate list length.
    popularity_top_n: int = 100
    candidates_k: int = 100

    # Implicit-feedback matrix factorisation.
    als_factors: int = 64
    als_iterations: int = 15
    als_regularization: float = 0.05
    als_alpha: float = 40.0
    seed: int = 42

    # Negative sampling: max(ratio * positives, top_k - positives) per customer.
    negative_ratio: int = 4
    negative_top_k: int = 100

    # Learning-to-rank model.
    ranker_sample_fraction: float = 0.05
    ranker_valid_fraction: float = 0.10
    ranker_max_rounds: int = 500
    ranker_learning_rate: float = 0.05
    ranker_depth: int = 6
    ranker_patience: int = 50

    # Evaluation cut-offs and serving default.
    k_values: tuple[int, ...] = field(default=(10, 100))
    default_request_k: int = 10

    def key(self) -> str:
        """Stable text form, used to name staged tables of one setting."""
        return repr(self)


DEFAULT = Params()
