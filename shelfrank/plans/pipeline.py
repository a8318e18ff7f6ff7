"""The recommender's tables, built on demand and shared between jobs.

``Pipeline`` is the single place that knows how one table follows from the
others: raw files -> id mapping -> clean tables -> date split -> popularity
list, factor model and candidates -> features -> re-ranker.  Each table is
built once per session and data folder, written as Parquet under the shared
checkpoint folder, and read back from there by every later job.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import cleaning, factors, features, popularity, ranker, sampling
from shelfrank.operators import split as splitting
from shelfrank.operators.boosting import ORDER, Fit
from shelfrank.operators.metrics import ground_truth
from shelfrank.params import DEFAULT, Params
from shelfrank.sources import tables
from shelfrank.workspace import Stages, checkpoint_root, modified_at

log = logging.getLogger("shelfrank")

_PIPELINES: dict[tuple[object, ...], Pipeline] = {}


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str, params: Params = DEFAULT, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.params = params
        if work_dir is None:
            digest = hashlib.sha1(f"{self.data_dir}|{params.key()}".encode()).hexdigest()[:16]
            app = spark.sparkContext.applicationId
            work_dir = f"{checkpoint_root(spark)}/shelfrank/{app}/{digest}"
        self.stages = Stages(spark, work_dir)
        self._models: dict[object, object] = {}
        self._lock = threading.RLock()

    @classmethod
    def for_session(cls, spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> Pipeline:
        """The shared pipeline of this session for one data folder and setting.

        When a raw table has been written anew since, a new pipeline takes its place.
        """
        written = tuple(modified_at(spark, tables.table_path(data_dir, name)) for name in ("articles", "customers", "purchases", "recommend_requests"))
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), params.key(), written)
        if key not in _PIPELINES:
            _PIPELINES[key] = cls(spark, data_dir, params)
        return _PIPELINES[key]

    def sharing_clean_tables(self, params: Params) -> Pipeline:
        """The pipeline of another setting over the same clean tables, which don't depend on it."""
        self.purchases_clean(), self.customers_clean()
        other = Pipeline.for_session(self.spark, self.data_dir, params)
        for name in ("customer_id_mapping", "purchases_clean", "customers_clean"):
            other.stages.remember(name, self.stages.path(name))
        return other

    # ---- raw inputs -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return tables.read_raw(self.spark, self.data_dir, name)

    def typed(self, name: str) -> DataFrame:
        return tables.read_typed(self.spark, self.data_dir, name)

    def articles(self) -> DataFrame:
        """The catalogue with its declared types (bounded in size)."""
        return self.typed("articles")

    # ---- ETL --------------------------------------------------------------
    def mapping(self) -> DataFrame:
        return self.stages.table("customer_id_mapping", lambda: cleaning.customer_id_mapping(self.typed("customers")))

    def customers_clean(self) -> DataFrame:
        return self.stages.table(
            "customers_clean", lambda: cleaning.clean_customers(self.typed("customers"), self.mapping())
        )

    def articles_typed(self) -> DataFrame:
        return self.stages.table("articles_typed", self.articles)

    def purchases_clean(self) -> DataFrame:
        return self.stages.table(
            "purchases_clean", lambda: cleaning.clean_purchases(self.typed("purchases"), self.mapping())
        )

    def run_etl(self) -> DataFrame:
        """Write mapping, typed articles, clean customers and clean purchases."""
        self.mapping()
        self.articles_typed()
        self.customers_clean()
        for name, table in {"purchases": self.purchases_clean(), "customers": self.customers_clean()}.items():
            n_rows, n_known = table.agg(F.count(F.lit(1)), F.count("customer_idx")).first()
            log.info("%s: %d rows, %d with an unknown customer id", name, n_rows, n_rows - n_known)
        return self.purchases_clean()

    # ---- split ------------------------------------------------------------
    def split_table(self) -> DataFrame:
        """Filtered train, valid and test rows, partitioned on disk by split."""
        return self.stages.table(
            "split", lambda: splitting.apply_split(self.purchases_clean(), self.params), partition_by=("split",)
        )

    def split_rows(self, name: str) -> DataFrame:
        cols = ["t_dat", "customer_idx", "article_id", "price", "sales_channel_id"]
        return self.split_table().filter(F.col("split") == name).select(*cols)

    def train(self) -> DataFrame:
        return self.split_rows("train")

    def valid(self) -> DataFrame:
        return self.split_rows("valid")

    def test(self) -> DataFrame:
        return self.split_rows("test")

    def train_raw(self) -> DataFrame:
        """Train window rows before the outlier filter."""
        return self.purchases_clean().filter(F.col("t_dat") <= F.lit(self.params.train_end))

    def truth(self, split: str) -> DataFrame:
        return self.stages.table(f"truth_{split}", lambda: ground_truth(self.split_rows(split)))

    # ---- popularity -------------------------------------------------------
    def popularity(self) -> DataFrame:
        return self.stages.table(
            "popularity", lambda: popularity.popularity_list(self.train(), self.params.popularity_top_n)
        )

    def popularity_model(self) -> popularity.PopularityRecommender:
        return popularity.PopularityRecommender(self.params.popularity_top_n).use(self.popularity())

    # ---- factor model -----------------------------------------------------
    def _alpha_key(self, alpha: float | None) -> str:
        a = self.params.als_alpha if alpha is None else alpha
        return f"a{float(a):g}".replace(".", "_")

    def article_coordinates(self) -> DataFrame:
        """The factor model's article axis: dense index of the train articles."""
        return self.stages.table("article_coordinates", lambda: factors.article_coordinates(self.train()))

    def article_coordinates_small(self) -> bool:
        if "article_coordinates_small" not in self._models:
            self._models["article_coordinates_small"] = factors.small_enough_to_broadcast(self.article_coordinates())
        return self._models["article_coordinates_small"]

    def als_model(self, alpha: float | None = None) -> factors.FactorModel:
        key = "als_" + self._alpha_key(alpha)
        with self._lock:
            if key not in self._models:
                items, small = self.article_coordinates(), self.article_coordinates_small()
                if key not in self.stages.names():
                    path = self.stages.new_path(key)
                    factors.fit_factors(self.train(), self.params, alpha, items, small).als.write().save(path)
                    self.stages.remember(key, path)
                self._models[key] = factors.FactorModel(ALSModel.load(self.stages.path(key)), items, small)
            return self._models[key]

    def candidates(self, alpha: float | None = None) -> DataFrame:
        """Up to K unbought model candidates per train customer, clustered by customer."""
        name = "candidates_" + self._alpha_key(alpha)

        def build() -> DataFrame:
            top = factors.unbought_top_k(self.als_model(alpha), self.train(), self.params.candidates_k)
            return top.repartition("customer_idx").sortWithinPartitions("customer_idx", "rank")

        return self.stages.table(name, build)

    # ---- features ---------------------------------------------------------
    def user_features(self) -> DataFrame:
        return self.stages.table("user_features", lambda: features.user_features(self.train(), self.params.train_end))

    def user_favorite_group(self) -> DataFrame:
        return self.stages.table(
            "user_favorite_group", lambda: features.user_favorite_group(self.train(), self.articles())
        )

    def item_features(self) -> DataFrame:
        return self.stages.table("item_features", lambda: features.item_features(self.train(), self.params.train_end))

    def item_age_affinity(self) -> DataFrame:
        return self.stages.table(
            "item_age_affinity", lambda: features.item_age_affinity(self.train(), self.customers_clean())
        )

    def customer_side(self) -> DataFrame:
        """All customer-keyed features in one table, built once."""
        return self.stages.table(
            "customer_side",
            lambda: features.customer_table(self.user_features(), self.user_favorite_group(), self.customers_clean()),
        )

    def article_side(self) -> DataFrame:
        """All article-keyed features in one table, built once (bounded by the catalogue)."""
        return self.stages.table(
            "article_side",
            lambda: features.article_table(self.item_features(), self.item_age_affinity(), self.articles()),
        )

    def article_side_rows(self) -> int:
        if "article_side_rows" not in self._models:
            self._models["article_side_rows"] = self.article_side().count()
        return self._models["article_side_rows"]

    def pair_features(self, pairs: DataFrame) -> DataFrame:
        small = self.article_side_rows() <= features.BROADCAST_ARTICLE_ROWS
        return features.attach_pair_features(pairs, self.customer_side(), self.article_side(), broadcast_articles=small)

    def positives(self) -> DataFrame:
        return self.stages.table("positives", lambda: sampling.positive_pairs(self.train()))

    def negatives(self) -> DataFrame:
        p = self.params
        return self.stages.table(
            "negatives",
            lambda: sampling.negative_samples(
                self.positives(), self.candidates(), p.negative_ratio, p.negative_top_k, p.seed, keep=["als_score"]
            ),
        )

    def training_table(self) -> DataFrame:
        """Labelled feature rows: positives plus sampled negatives, clustered by customer.

        A sampled negative keeps its score as a candidate.  Bought articles are
        no candidates, so the model scores them; a null score would give the
        label away.
        """

        def build() -> DataFrame:
            bought = factors.score_pairs(self.als_model(), self.positives()).withColumnRenamed("score", "als_score")
            table = self.pair_features(bought.unionByName(self.negatives()))
            cols = features.pair_feature_columns(["customer_idx", "article_id"], has_label=True)
            return table.select(*cols).repartition("customer_idx").sortWithinPartitions("customer_idx", "article_id")

        return self.stages.table("training_table", build)

    def eval_customers(self, split: str) -> DataFrame:
        return self.split_rows(split).filter(F.col("customer_idx").isNotNull()).select("customer_idx").distinct()

    def cold_customers(self, split: str) -> DataFrame:
        """Split customers without a filtered-train row."""
        return self.eval_customers(split).join(self.train().select("customer_idx"), "customer_idx", "left_anti")

    def cold_fallback_candidates(self, split: str) -> DataFrame:
        cold = self.cold_customers(split)
        listed = popularity.same_list_for_users(cold, self.popularity())
        return listed.select(
            "customer_idx",
            "article_id",
            F.col("rank").alias("candidate_rank"),
            F.lit(None).cast("float").alias("als_score"),
        )

    def eval_candidates(self, split: str) -> DataFrame:
        warm = self.candidates().join(self.eval_customers(split), "customer_idx", "left_semi").select(
            "customer_idx", "article_id", F.col("rank").alias("candidate_rank"), "als_score"
        )
        return warm.unionByName(self.cold_fallback_candidates(split))

    def eval_features(self, split: str) -> DataFrame:
        def build() -> DataFrame:
            table = self.pair_features(self.eval_candidates(split))
            cols = ["customer_idx", "article_id", "candidate_rank"] + features.FEATURE_COLUMNS
            return table.select(*cols).repartition("customer_idx").sortWithinPartitions("customer_idx", "candidate_rank")

        return self.stages.table(f"eval_features_{split}", build)

    def labelled_eval_features(self, split: str) -> DataFrame:
        truth = self.truth(split).withColumn("_hit", F.lit(1))
        return (
            self.eval_features(split)
            .join(truth, ["customer_idx", "article_id"], "left")
            .withColumn("label", F.coalesce(F.col("_hit"), F.lit(0)))
            .drop("_hit")
        )

    # ---- re-ranker --------------------------------------------------------
    def ranker_sample(self) -> DataFrame:
        p = self.params
        return self.stages.table(
            "ranker_sample", lambda: sampling.sample_by_user(self.training_table(), p.ranker_sample_fraction, p.seed)
        )

    def ranker_stop_rows(self) -> DataFrame:
        p = self.params
        return self.stages.table(
            "ranker_stop_rows",
            lambda: sampling.sample_by_user(self.labelled_eval_features("valid"), p.ranker_valid_fraction, p.seed),
        )

    def ranker_models(self, rates: Sequence[float], objective: str = ORDER) -> list[tuple[ranker.RankerModel, Fit]]:
        """A saved model and its fit per learning rate; those not fitted yet are fitted together."""
        p = self.params
        with self._lock:
            missing = [rate for rate in dict.fromkeys(rates) if (objective, rate) not in self._models]
            if missing:
                found = ranker.fit_rankers(self.ranker_sample(), self.ranker_stop_rows(), missing, p.ranker_max_rounds, p.ranker_depth, p.ranker_patience, objective)
                for rate, (model, fit) in zip(missing, found, strict=True):
                    path = self.stages.new_path(f"ranker_{objective}")
                    model.save(self.spark, path)
                    self._models[objective, rate] = ranker.RankerModel.load(self.spark, path), fit
            return [self._models[objective, rate] for rate in rates]

    def ranker_model(self, objective: str = ORDER) -> ranker.RankerModel:
        return self.ranker_models([self.params.ranker_learning_rate], objective)[0][0]

    def ranker_predictions(self, split: str = "valid") -> DataFrame:
        def build() -> DataFrame:
            scored = ranker.score_rows(self.ranker_model(), self.eval_features(split))
            return ranker.rank_by_score(scored)

        return self.stages.table(f"ranker_predictions_{split}", build)

    # ---- erasure ----------------------------------------------------------
    def erase(self, customer_ids: DataFrame) -> None:
        """Take customers out of the stored tables and the factor model; everyone else keeps rows and index.

        Tables derived from these are deleted and built anew when asked for.
        The id mapping is rewritten last: it tells which rows are the erased
        customers', so a run that failed halfway can simply be repeated.
        """
        model, candidates = "als_" + self._alpha_key(None), "candidates_" + self._alpha_key(None)
        ids = customer_ids.select("customer_id").distinct()
        with self._lock:
            self.als_model(), self.candidates(), self.customers_clean()
            kept = {model, candidates, "split", "purchases_clean", "customers_clean", "customer_id_mapping", "article_coordinates", "articles_typed"}
            for name in set(self.stages.names()) - kept:
                self.stages.drop(name)
            self._models = {key: found for key, found in self._models.items() if key == "article_coordinates_small"}
            erased = self.stages.table("erased", lambda: self.mapping().join(ids, "customer_id", "left_semi"))

            def left(table: DataFrame, key: str = "customer_idx") -> DataFrame:
                return table.join(erased.select(key), key, "left_anti").select(*table.columns)

            ordered = left(self.candidates()).repartition("customer_idx").sortWithinPartitions("customer_idx", "rank")
            self.stages.replace(candidates, ordered.write.parquet)
            self.stages.replace(model, lambda path: factors.copy_without_customers(self.spark, self.stages.path(model), path, erased))
            self.stages.replace("split", left(self.split_table()).write.partitionBy("split").parquet)
            self.stages.replace("purchases_clean", left(self.purchases_clean()).write.parquet)
            self.stages.replace("customers_clean", left(self.customers_clean()).write.parquet)
            self.stages.replace("customer_id_mapping", left(self.mapping(), "customer_id").write.parquet)
            self.stages.drop("erased")
