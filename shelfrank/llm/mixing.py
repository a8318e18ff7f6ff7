"""Mix sources to target weights without repeating any source too often.

Each source asks for a share of the corpus in proportion to its weight.  A
source that would have to be read more than ``max_epochs`` times stops there,
and what it can't deliver is shared among the others by weight, until nobody
is above its limit.  A source read 2.4 times is taken twice whole and once by
a seeded draw of four tenths of its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.staging import written
from shelfrank.operators.positions import running_position

DRAWS = 64
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add weight and target to a table of (source, source_size).

    Sources in ascending order, null last, take the weights in turn.  Capped
    water-filling: the level is what one unit of weight receives.  Raising it
    after each round of caps needs one small aggregate per round.
    """
    placed = running_position(sizes, [F.col("source").asc_nulls_last()], start_col="place")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("place", F.lit(len(weights))).cast("int"))
    table = written(placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(max_epochs)).alias("cap")), "sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(level) >= F.col("cap")
        row = table.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("cap"))), F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return table.select("source", "source_size", "weight", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def _uniform(id_col: str, size_col: str, seed: int, draw: Column) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col), F.col(size_col), F.lit(seed), draw), F.lit(1 << 52)) / float(1 << 52)


def mix_sources(
    docs: DataFrame,
    size_col: str,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add source_size, target and repeats to every document.

    ``repeats`` says how often the mix takes the document: the whole passes
    over its source, and one more if a seeded draw picks it.  Of DRAWS seeded
    draws each source uses the one whose size comes nearest to its target, so
    a few long documents don't upset a small source.  Only sizes per source
    are shuffled; documents stay where they are.

    A null source is a source of its own, the last in order.  A null size
    counts as 0.  Rows that repeat id and size share their draw.  Columns of
    docs named like the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "repeats")
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    slim = written(docs.select(F.col(source_col).alias("source"), F.col(id_col), F.col(size_col), size.alias("_size")), "sizes")
    sizes = slim.groupBy("source").agg(F.sum("_size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, max_epochs).withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.col("whole"))
    small = F.broadcast if targets.count() <= BROADCAST_SOURCES else lambda df: df

    extra = [F.sum(F.when(_uniform(id_col, size_col, seed, F.lit(k)) < F.col("part"), F.col("_size")).otherwise(0)) for k in range(DRAWS)]
    by_source = small(targets.select(F.col("source").alias("_source"), "part"))
    drawn = slim.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source").agg(F.array(*extra).alias("extra"))
    chosen = drawn.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    miss = F.transform("extra", lambda x: F.abs(x - F.col("part") * F.col("source_size")))
    plan = written(
        chosen.withColumn("miss", miss).select(
            F.col("source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"), F.col("part").alias("_part"),
            (F.array_position("miss", F.array_min("miss")) - 1).cast("int").alias("_draw"),
        ),
        "mix",
    )
    once_more = (_uniform(id_col, size_col, seed, F.col("_draw")) < F.col("_part")).cast("int")
    return (
        docs.join(small(plan), F.col(source_col).eqNullSafe(F.col("_source")), "left")
        .withColumn("repeats", (F.col("_whole") + once_more).cast("int"))
        .drop("_source", "_whole", "_part", "_draw")
    )
