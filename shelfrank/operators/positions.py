"""Global positions in a sort order, computed without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned on the sort key, each partition
numbers its own rows (or keeps a running sum of a weight column), and the
totals of the earlier partitions are added as an offset.  The offset table has one row
per partition, so broadcasting it is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _running_sums(ranged: DataFrame) -> DataFrame:
    """Add _part and _local, the sum of ``_w`` over the earlier rows of the partition."""
    with_part = ranged.withColumn("_part", F.spark_partition_id())
    out_schema = T.StructType(with_part.schema.fields + [T.StructField("_local", T.LongType(), False)])

    def local_running_sum(batches):
        # Batches of one partition arrive in sorted order; carry the total
        # from one batch to the next.
        carried = 0
        for pdf in batches:
            w = pdf["_w"].astype("int64")
            cum = w.cumsum() - w + carried
            carried += int(w.sum())
            pdf = pdf.assign(_local=cum.astype("int64"))
            yield pdf

    return with_part.mapInPandas(local_running_sum, out_schema)


def running_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    weight: str | None = None,
    start_col: str = "_start",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``start_col``: the summed weight of all rows before this one.

    Rows are ordered by ``order_by`` (ascending unless a column says
    otherwise); the order must be total (unique keys) for the result to be
    repeatable.  Without ``weight`` every row weighs 1, so ``start_col`` is
    the 0-based row position.
    """
    n = num_partitions or _num_partitions(df)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    if weight is None:
        # A generated id holds the partition number above bit 33 and the row's place below.
        row_id = F.monotonically_increasing_id()
        numbered = ranged.withColumn("_id", row_id).select(
            *df.columns,
            F.lit(1).cast("long").alias("_w"),
            F.shiftright("_id", 33).cast("int").alias("_part"),
            F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"),
        )
    else:
        numbered = _running_sums(ranged.withColumn("_w", F.col(weight).cast("long")))
    # Offsets and rows must come from one execution of the range split (its
    # bounds are sampled), so the numbered rows are checkpointed once and
    # both branches read them.
    local = numbered.checkpoint(eager=True)
    totals = local.groupBy("_part").agg(F.sum("_w").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(start_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset", "_w")
    )


def dense_index(df: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Distinct ``keys`` with their 0-based position in ascending key order.

    Strings compare by byte value, so the index does not depend on row order
    or on locale.  The result has no gaps: 0..n-1.
    """
    distinct = df.select(*keys).distinct()
    return running_position(distinct, list(keys), start_col=index_col)


def first_n_by(df: DataFrame, order_by: Sequence[str | Column], n: int, position_col: str = "_position") -> DataFrame:
    """The first ``n`` rows in the given total order, computed distributedly."""
    return running_position(df, order_by, start_col=position_col).filter(F.col(position_col) < n)


def _placed_values(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null values per group with their count ``_cnt``, the number
    of smaller ones in the group ``_before`` and the group's size ``n``.

    Values are first counted per distinct value, then positioned globally by
    (group, value); a group's start is the smallest start inside it.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    positioned = running_position(counts, [*keys, value], weight="_cnt")
    group_stats = positioned.groupBy(*keys).agg(F.min("_start").alias("_gstart"), F.sum("_cnt").alias("n"))
    return positioned.join(group_stats, list(keys)).withColumn("_before", F.col("_start") - F.col("_gstart"))


def _holds(place: Column) -> Column:
    """Whether the value stands at this 0-based place of its sorted group."""
    return (F.col("_before") <= place) & (place < F.col("_before") + F.col("_cnt"))


def nearest_rank_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Nearest-observation quantiles: the sorted value at 0-based position
    round(q * (n - 1)), halves rounded up.  Nulls are skipped.

    Returns ``group_by`` columns, ``q``, ``value`` (as double) and ``n``.
    """
    source = df if group_by else df.withColumn("_all", F.lit(0))
    placed = _placed_values(source, value, list(group_by) or ["_all"])
    targets = placed.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    return targets.filter(_holds(F.floor(F.col("q") * (F.col("n") - 1) + F.lit(0.5)))).select(
        *group_by, "q", F.col(value).cast("double").alias("value"), F.col("n").cast("long").alias("n")
    )


def exact_medians(df: DataFrame, value: str, group_by: Sequence[str]) -> DataFrame:
    """``group_by`` columns and ``median``: the middle value, or the mean of the two middle ones.

    Unlike the built-in median, no task holds all values of a group.  Nulls
    are skipped; a group without a value has no row.
    """
    placed = _placed_values(df, value, group_by)
    middle = _holds(F.floor((F.col("n") - 1) / 2)).cast("int") + _holds(F.floor(F.col("n") / 2)).cast("int")
    return placed.filter(middle > 0).groupBy(*group_by).agg((F.sum(F.col(value) * middle) / 2).alias("median"))
