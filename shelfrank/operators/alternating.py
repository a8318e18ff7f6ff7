"""Iterations of implicit alternating least squares in which no vector is shuffled.

Each iteration solves the vectors of all articles from those of the customers,
then the other way round.  The ratings are dealt once, by customer and by
article, into blocks.  A task holds one block of ratings while all blocks of
the other side's vectors pass by, and keeps the vectors that its ratings need.
So an iteration writes every article's vector once, whatever the number of
blocks that need it, and keeps the customers' vectors in Spark's cache.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.workspace import Stages, checkpoint_root, session_settings

# Vectors of one side: ids in ascending order, their vectors, and the sum of the vectors' outer products.
VECTORS = "ids binary, vectors binary, outer binary"
RATINGS = "owners binary, others binary, counts binary"

# Ratings whose vectors are taken up at once.
RATINGS_AT_ONCE = 1 << 16

Batches = Iterator[pa.RecordBatch]


def _packed(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([column.tobytes()], pa.binary()) for column in columns], names)


def _packed_vectors(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    exact = vectors.astype(np.float64)
    return _packed(VECTORS, ids.astype(np.int32), vectors.astype(np.float32), exact.T @ exact)


def _pack_ratings(batches: Batches) -> Batches:
    """All ratings of a partition as one row."""
    parts = [[column.to_numpy() for column in batch.columns] for batch in batches if batch.num_rows]
    if parts:
        yield _packed(RATINGS, *map(np.concatenate, zip(*parts, strict=True)))


def _pack_vectors(batches: Batches) -> Batches:
    for batch in batches:
        if batch.num_rows:
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids)
            yield _packed_vectors(ids[order], batch.column(1).flatten().to_numpy().reshape(len(ids), -1)[order])


def _unpack_vectors(batches: Batches) -> Batches:
    for batch in batches:
        for ids, vectors in zip(batch.column("ids"), batch.column("vectors"), strict=True):
            found, flat = np.frombuffer(ids.as_buffer(), np.int32), np.frombuffer(vectors.as_buffer(), np.float32)
            rank = len(flat) // len(found)
            for start in range(0, len(found), 10_000):
                part = found[start : start + 10_000]
                ends = np.arange(len(part) + 1, dtype=np.int32) * rank
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat[start * rank : (start + len(part)) * rank]))
                yield pa.RecordBatch.from_arrays([pa.array(part), lists], ["id", "features"])


def solved(owners: np.ndarray, place: np.ndarray, counts: np.ndarray, vectors: np.ndarray, outer: np.ndarray, alpha: float, regularization: float) -> tuple[np.ndarray, np.ndarray]:
    """Owners and their vectors; rating i is ``counts[i]`` of ``owners[i]`` (ascending) for ``vectors[place[i]]``.

    A vector x solves (Y'Y + sum(c y y') + regularization * n * I) x = sum((1 + c) y)
    over the owner's n ratings, with c = alpha * count and Y'Y in ``outer``.
    """
    ids, starts, n = np.unique(owners, return_index=True, return_counts=True)
    found = np.empty((len(ids), len(outer)), np.float32)
    values, basis = np.linalg.eigh(outer)
    few = (n < len(outer)) & (alpha > 0) & (regularization > 0)
    for size in np.unique(n[few]):
        same = np.flatnonzero(few & (n == size))
        for part in np.array_split(same, -(-len(same) * size // RATINGS_AT_ONCE)):
            rows = starts[part][:, None] + np.arange(size)
            found[part] = _solved_by_ratings(vectors[place[rows]], alpha * counts[rows].astype(np.float64), values, basis, regularization)
    for i in np.flatnonzero(~few):
        left, right = outer + regularization * n[i] * np.eye(len(outer)), np.zeros(len(outer))
        for start in range(starts[i], starts[i] + n[i], RATINGS_AT_ONCE):
            rows = slice(start, min(start + RATINGS_AT_ONCE, starts[i] + n[i]))
            y, c = vectors[place[rows]].astype(np.float64), alpha * counts[rows].astype(np.float64)
            left += (y.T * c) @ y
            right += (1 + c) @ y
        found[i] = np.linalg.solve(left, right)
    return ids, found


def _solved_by_ratings(y: np.ndarray, c: np.ndarray, values: np.ndarray, basis: np.ndarray, regularization: float) -> np.ndarray:
    """The same solutions for owners of equally many ratings, fewer than a vector has places.

    Y'Y is diagonal in its own basis, so by the Woodbury identity one equation per rating is left to solve.
    """
    size = y.shape[1]
    y = y.astype(np.float64) @ basis
    scaled = y / (values + regularization * size)
    inner = scaled @ y.transpose(0, 2, 1)
    inner[:, np.arange(size), np.arange(size)] += 1 / c
    weights = np.linalg.solve(inner, ((1 + c) / c)[..., None])
    return (weights.transpose(0, 2, 1) @ scaled)[:, 0] @ basis.T


def _solver(rank: int, alpha: float, regularization: float) -> Callable[[Batches], Batches]:
    def solve(batches: Batches) -> Batches:
        needed = None
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, outer, *ratings = (column[row].as_buffer() for column in batch.columns)
                if needed is None:  # the block of ratings is the same in all rows of a task
                    owners, others, counts = (np.frombuffer(bytes(x), t) for x, t in zip(ratings, (np.int32, np.int32, np.float32), strict=True))
                    needed, place = np.unique(others, return_inverse=True)
                    kept, total = np.empty((len(needed), rank), np.float32), np.zeros((rank, rank))
                ids = np.frombuffer(ids, np.int32)
                at = np.minimum(np.searchsorted(ids, needed), len(ids) - 1)
                hit = ids[at] == needed
                kept[hit] = np.frombuffer(vectors, np.float32).reshape(-1, rank)[at[hit]]
                total += np.frombuffer(outer).reshape(rank, rank)
        if needed is not None:
            yield _packed_vectors(*solved(owners, place, counts, kept, total, alpha, regularization))

    return solve


def alternate(ratings: DataFrame, customers: DataFrame, iterations: int, rank: int, alpha: float, regularization: float, blocks: int, write: Callable[[DataFrame, DataFrame], None]) -> None:
    """Run the iterations from the vectors ``customers`` (id, features) and ``write`` both sides' (id, features).

    ``ratings`` has the columns (customer, article, count), one row per pair.
    Earlier vectors are given up as soon as newer ones are there.
    """
    spark = ratings.sparkSession
    customer, article, count = ratings.columns
    stages = Stages(spark, f"{checkpoint_root(spark)}/shelfrank/fit-{uuid.uuid4().hex[:12]}")
    solve = _solver(rank, alpha, regularization)

    def dealt(owner: str, other: str) -> DataFrame:
        columns = ratings.selectExpr(f"int({owner}) owner", f"int({other}) other", f"float({count}) n")
        return columns.repartition(blocks, "owner").sortWithinPartitions("owner", "other").mapInArrow(_pack_ratings, RATINGS).persist()

    def step(vectors: DataFrame, dealt_ratings: DataFrame) -> DataFrame:
        return vectors.coalesce(1).crossJoin(dealt_ratings).mapInArrow(solve, VECTORS)

    by_customer, by_article = dealt(customer, article), dealt(article, customer)
    vectors = customers.select("id", "features").mapInArrow(_pack_vectors, VECTORS).persist()
    for table in (by_customer, by_article, vectors):
        table.count()
    # Rows are few and large: they are handed over one by one, and no side is sent to all tasks through the driver.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for _ in range(iterations):
            articles = step(vectors, by_article)
            if "articles" in stages.names():
                stages.replace("articles", articles.write.parquet)
            else:
                stages.table("articles", lambda found=articles: found)
            newer = step(spark.read.parquet(stages.path("articles")), by_customer).persist()
            newer.count()
            vectors.unpersist()
            vectors = newer
    unpacked = [side.mapInArrow(_unpack_vectors, "id int, features array<float>") for side in (vectors, spark.read.parquet(stages.path("articles")))]
    write(*unpacked)
    stages.drop("articles")
    for table in (vectors, by_customer, by_article):
        table.unpersist()
