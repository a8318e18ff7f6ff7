"""Implicit-feedback matrix factorisation (alternating least squares).

Confidence of a customer-article pair is ``1 + alpha * n`` with ``n`` its
number of train rows.  Spark's implicit ALS applies exactly that weighting to
the rating column, so the model is fed ``rating = n`` and ``alpha``; feeding
the confidence itself would apply alpha twice.

The article side of the matrix is the dense article index (0..n-1 in id
order), not the article id.  Spark ALS places an id in block ``id mod
blocks``; article ids are product code * 1000 + colour code, so their
remainders follow the colour codes and one block would carry a large share
of all purchases.  Consecutive index values spread the articles evenly.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.alternating import alternate
from shelfrank.operators.positions import dense_index
from shelfrank.params import Params
from shelfrank.workspace import checkpoint_root, session_settings, shuffle_files_released

USER = "customer_idx"
ITEM = "article_id"
ITEM_IDX = "article_idx"

# Largest article index sent to every task; above it the index is joined by shuffle.
BROADCAST_ITEM_ROWS = 2_000_000

# In every iteration of the fit all factor vectors pass by every block of ratings,
# so it uses no more blocks than keep all cores busy and a block in memory.
ROWS_PER_BLOCK = 2_000_000
LEAST_BLOCKS = 12

# Scoring: rows of a packed block, articles multiplied at once, and articles that one task holds.
USERS_PER_BLOCK = 4096
ITEMS_PER_BLOCK = 16384
ITEMS_AT_ONCE = 2048
ITEMS_PER_PASS = 1 << 20


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model with the article index it was fitted on.

    ``items`` maps ``article_id`` to the matrix column ``article_idx``;
    ``broadcast_items`` says the caller checked its size against
    ``BROADCAST_ITEM_ROWS``.
    """

    als: ALSModel
    items: DataFrame
    broadcast_items: bool

    def _items(self) -> DataFrame:
        return F.broadcast(self.items) if self.broadcast_items else self.items


def article_coordinates(train: DataFrame) -> DataFrame:
    """(article_id, article_idx): dense index of the articles bought in ``train``."""
    return dense_index(train.filter(F.col(ITEM).isNotNull()), [ITEM], ITEM_IDX)


def small_enough_to_broadcast(items: DataFrame) -> bool:
    return items.count() <= BROADCAST_ITEM_ROWS


def pair_counts(train: DataFrame) -> DataFrame:
    """(customer_idx, article_id, n): train rows per distinct pair."""
    return (
        train.filter(F.col(USER).isNotNull())
        .groupBy(USER, ITEM)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def interaction_confidence(counts: DataFrame, user_index: DataFrame, article_index: DataFrame, alpha: float) -> DataFrame:
    """Pair counts with the matrix coordinates and ``1 + alpha * n``."""
    return (
        counts.join(user_index, USER)
        .join(article_index, ITEM)
        .select(
            USER,
            ITEM,
            "matrix_user_idx",
            "article_idx",
            F.col("n").cast("long").alias("n"),
            (F.lit(1.0) + F.lit(float(alpha)) * F.col("n")).alias("confidence"),
        )
    )


def _blocks(train: DataFrame) -> int:
    """Blocks per side of the matrix: at most the session's shuffle partitions."""
    spark = train.sparkSession
    wanted = max(LEAST_BLOCKS, spark.sparkContext.defaultParallelism, -(-train.count() // ROWS_PER_BLOCK))
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), wanted)


def fit_factors(
    train: DataFrame,
    params: Params,
    alpha: float | None = None,
    items: DataFrame | None = None,
    broadcast_items: bool | None = None,
) -> FactorModel:
    """Fit implicit ALS on the pair counts of ``train``.

    Spark's ALS checks the ids and draws the first vectors; its own iterations
    would shuffle each vector to all blocks that need it, so they are run by
    ``alternate``, which solves the same equations.

    The user coordinate is customer_idx, dense already; the item coordinate
    is the article index ``items`` (built from ``train`` when not given).
    Spark ALS fails loudly if either leaves the int range.
    """
    spark = train.sparkSession
    blocks = _blocks(train)
    if items is None:
        items = article_coordinates(train)
    if broadcast_items is None:
        broadcast_items = small_enough_to_broadcast(items)
    index = F.broadcast(items) if broadcast_items else items
    ratings = (
        pair_counts(train)
        .join(index, ITEM)
        .select(F.col(USER), F.col(ITEM_IDX).cast("int").alias(ITEM_IDX), F.col("n").cast("float").alias("n"))
    )
    als = ALS(
        rank=params.als_factors,
        maxIter=0,
        implicitPrefs=True,
        userCol=USER,
        itemCol=ITEM_IDX,
        ratingCol="n",
        seed=params.seed,
        coldStartStrategy="nan",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=1,  # the shuffle files of an iteration can go once the next has begun
    )
    folder = f"{checkpoint_root(spark)}/shelfrank/als-{uuid.uuid4().hex[:12]}"
    with shuffle_files_released(spark):
        fitted = als.fit(ratings)
        if params.als_iterations:
            fitted.write().save(f"{folder}/first")
            alternate(
                ratings.select(USER, ITEM_IDX, "n"),
                spark.read.parquet(f"{folder}/first/userFactors"),
                params.als_iterations,
                params.als_factors,
                float(params.als_alpha if alpha is None else alpha),
                params.als_regularization,
                blocks,
                lambda customers, articles: _write_model(f"{folder}/first", f"{folder}/fitted", customers, articles),
            )
            fitted = ALSModel.load(f"{folder}/fitted")
    return FactorModel(fitted, items, bool(broadcast_items))


def _write_model(source: str, target: str, customers: DataFrame, articles: DataFrame) -> None:
    """Save a factor model with the settings of the one at ``source`` and other vectors."""
    customers.write.parquet(f"{target}/userFactors")
    articles.write.parquet(f"{target}/itemFactors")
    customers.sparkSession.read.text(f"{source}/metadata").write.text(f"{target}/metadata")


def copy_without_customers(spark: SparkSession, source: str, target: str, customers: DataFrame) -> None:
    """Copy a saved factor model, leaving out the vectors of ``customers``; the other vectors stay the same."""
    gone = customers.select(F.col(USER).cast("int").alias("id"))
    left = spark.read.parquet(f"{source}/userFactors").join(gone, "id", "left_anti")
    _write_model(source, target, left, spark.read.parquet(f"{source}/itemFactors"))


def factor_vectors(model: FactorModel) -> DataFrame:
    """(side, id, factors): customer and article factor vectors of a model; articles by article id."""
    users = model.als.userFactors.select(
        F.lit("customer").alias("side"), F.col("id").cast("long").alias("id"), "features"
    )
    items = model.als.itemFactors.join(model._items(), F.col("id") == F.col(ITEM_IDX)).select(
        F.lit("article").alias("side"), F.col(ITEM).cast("long").alias("id"), "features"
    )
    return users.unionByName(items).withColumnRenamed("features", "factors")


def _user_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Customers with factors and bought articles, packed as ``USERS_PER_BLOCK`` to a row."""
    for batch in batches:
        for at in range(0, batch.num_rows, USERS_PER_BLOCK):
            part = batch.slice(at, USERS_PER_BLOCK)
            bought = part.column("bought")
            columns = part.column(USER), part.column("features").flatten(), bought.value_lengths(), bought.flatten()
            types = np.int64, np.float32, np.int32, np.int32
            packed = [pa.array([column.to_numpy(zero_copy_only=False).astype(t).tobytes()], pa.binary()) for column, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(packed, ["users", "user_factors", "n_bought", "bought"])


def _item_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Articles with factors, packed as one row per batch."""
    for batch in batches:
        if batch.num_rows:
            ids, vectors = batch.column(ITEM).to_numpy(), batch.column("features").flatten().to_numpy()
            packed = [pa.array([x.tobytes()], pa.binary()) for x in (ids.astype(np.int32), vectors.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(packed, ["items", "item_factors"])


class _BestOfBlock:
    """The best ``k`` unbought articles so far of one block of customers."""

    def __init__(self, users: bytes, vectors: bytes, n_bought: bytes, bought: bytes, k: int):
        self.users, self.k = np.frombuffer(users, np.int64), k
        self.vectors = np.frombuffer(vectors, np.float32).reshape(len(self.users), -1)
        self.norms = np.linalg.norm(self.vectors, axis=1) * 1.0001  # no rounding may hide an article
        self.bought = np.frombuffer(bought, np.int32)
        self.buyer = np.repeat(np.arange(len(self.users)), np.frombuffer(n_bought, np.int32))
        self.least = np.full(len(self.users), -np.inf, np.float32)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.float32))]
        self.waiting = 0

    def _scores(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Scores of some customers; minus infinity for what they bought."""
        scores = self.vectors[rows] @ vectors.T
        order = np.argsort(ids)
        place = order[np.minimum(np.searchsorted(ids, self.bought, sorter=order), len(ids) - 1)]
        row = np.full(len(self.users), -1)
        row[rows] = np.arange(len(rows))
        hit = (ids[place] == self.bought) & (row[self.buyer] >= 0)
        scores[row[self.buyer[hit]], place[hit]] = -np.inf
        return scores

    def expect(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Learn from some articles which score the k-th best reaches at least."""
        if len(ids) >= self.k:
            least = np.partition(self._scores(np.arange(len(self.users)), ids, vectors), -self.k, axis=1)[:, -self.k]
            self.least = np.where(np.isfinite(least), least - 1e-4 * np.abs(least), least)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        longest = np.linalg.norm(vectors, axis=1).max()
        rows = np.flatnonzero(self.norms * longest >= self.least)  # no other customer's score can be high enough
        if len(rows):
            scores = self._scores(rows, ids, vectors)
            row, place = np.nonzero((scores >= self.least[rows, None]) & (scores > -np.inf))
            self.found.append((rows[row], ids[place], scores[row, place]))
            self.waiting += len(row)
            if self.waiting > 2 * self.k * len(self.users):
                self._keep_best()

    def _keep_best(self) -> None:
        row, ids, scores = map(np.concatenate, zip(*self.found, strict=True))
        order = np.lexsort((ids, -scores, row))
        row, ids, scores = row[order], ids[order], scores[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == self.k - 1
        self.least[row[last]] = np.maximum(self.least[row[last]], scores[last])
        self.found = [(row[rank < self.k], ids[rank < self.k], scores[rank < self.k])]
        self.waiting = 0

    def lists(self) -> pa.RecordBatch:
        self._keep_best()
        row, ids, scores = self.found[0]
        ends = np.searchsorted(row, np.arange(len(self.users) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids)], ["neg", ITEM])
        return pa.RecordBatch.from_arrays([pa.array(self.users), pa.ListArray.from_arrays(pa.array(ends), entries)], [USER, "top"])


def _best_of_blocks(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for at in range(batch.num_rows):
                # The blocks of articles follow each other for one block of customers.
                users, vectors, n_bought, bought, items, item_vectors, first, first_vectors = (column[at].as_buffer() for column in batch.columns)
                if block is None or not np.array_equal(block.users, np.frombuffer(users, np.int64)):
                    if block is not None:
                        yield block.lists()
                    block = _BestOfBlock(bytes(users), bytes(vectors), bytes(n_bought), bytes(bought), k)
                    block.expect(*_articles(first, first_vectors))
                ids, matrix = _articles(items, item_vectors)
                for start in range(0, len(ids), ITEMS_AT_ONCE):
                    block.add(ids[start : start + ITEMS_AT_ONCE], matrix[start : start + ITEMS_AT_ONCE])
        if block is not None:
            yield block.lists()

    return best


def _articles(ids: pa.Buffer, vectors: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int32)
    return found, np.frombuffer(vectors, np.float32).reshape(len(found), -1)


def unbought_top_k(model: FactorModel, train: DataFrame, k: int) -> DataFrame:
    """(customer_idx, rank, article_id, als_score): best ``k`` unbought articles.

    Every customer is scored against every article, a block of customers at a
    time with all blocks of articles passing by, and only the best ``k``
    unbought ones leave the task.  So what is shuffled grows with the lists
    and not with customers times articles.

    A catalogue above ``ITEMS_PER_PASS`` articles is dealt over several tasks
    per block of customers, whose lists are merged.  The articles with the
    longest vectors go to all of them: they tell which score a list's last
    place needs at least, so that a task seldom returns what isn't kept.  A
    customer is skipped where even the longest vector can't reach that score.
    """
    spark = train.sparkSession
    bought = train.filter(F.col(USER).isNotNull() & F.col(ITEM).isNotNull()).groupBy(USER).agg(F.collect_set(F.col(ITEM).cast("int")).alias("bought"))
    users = model.als.userFactors.select(F.col("id").cast("long").alias(USER), "features").join(bought, USER)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    items = model.als.itemFactors.join(model._items(), F.col("id") == F.col(ITEM_IDX)).select(F.col(ITEM).cast("int").alias(ITEM), "features", length.alias("length"))
    passes = max(1, -(-model.items.count() // ITEMS_PER_PASS))
    checkpoint_root(spark)
    packed = "items binary, item_factors binary"
    # Blocks are few and large rows that cost much work: tasks are not merged by size, and few rows are handed over at once.
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": str(ITEMS_PER_BLOCK)}):
        item_blocks = items.repartition(passes, ITEM).sortWithinPartitions(F.desc("length")).select(ITEM, "features").mapInArrow(_item_blocks, packed).checkpoint()
        longest = items.orderBy(F.desc("length"), ITEM).limit(ITEMS_AT_ONCE).coalesce(1).select(ITEM, "features").mapInArrow(_item_blocks, packed).toDF("first", "first_factors").limit(1).checkpoint()
        user_blocks = users.select(USER, "features", "bought").mapInArrow(_user_blocks, "users binary, user_factors binary, n_bought binary, bought binary").checkpoint()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        pairs = user_blocks.crossJoin(item_blocks.crossJoin(F.broadcast(longest)))
        lists = pairs.mapInArrow(_best_of_blocks(k), f"{USER} long, top array<struct<neg: float, {ITEM}: int>>").checkpoint()
    best = lists.groupBy(USER).agg(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return best.select(USER, F.posexplode("top").alias("_pos", "_r")).select(
        USER, (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_r")[ITEM].alias(ITEM), (-F.col("_r")["neg"]).alias("als_score")
    )


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Pairs with ``score`` = dot product of the factors; null when a side is unknown.

    The model refuses null ids, so rows missing either id, or whose article
    is not in the index, skip the model and get a null score; one row out per
    row in (the index has one row per article).
    """
    indexed = pairs.join(model._items(), ITEM, "left")
    complete = F.col(USER).isNotNull() & F.col(ITEM_IDX).isNotNull()
    scored = model.als.transform(indexed.filter(complete)).withColumn(
        "score", F.when(F.isnan("prediction"), F.lit(None)).otherwise(F.col("prediction")).cast("float")
    ).drop("prediction")
    rest = indexed.filter(~complete).withColumn("score", F.lit(None).cast("float"))
    return scored.unionByName(rest).drop(ITEM_IDX)
