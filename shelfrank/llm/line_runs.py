"""Delete later copies of line runs that occur more than once in a corpus.

The corpus is one long sequence of line ids, and the question is which of its
suffixes begin alike.  Blocks of 1, 2, 4, ... lines are named by doubling: the
name of a block is a hash of the names of its two halves.  Any run of lines
is covered by two blocks of one size, so two names identify it.  Names put the
suffixes in an order in which those that share a run stand together: each such
interval has the run as its common prefix.

Only runs of at least ``min_words`` words matter, so the doubling ends once a
block is that long and an interval needs to be known only down to that depth.
For every line two runs are looked up, the shortest sufficient one that begins
and the shortest that ends with it.  Together these cover every longer
repeated run entirely.  Names need only the document's own lines; what crosses
the network are the names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm.staging import written
from shelfrank.llm.tokens import mix, numbered, slices, text_bytes, word_hashes

MIN_WORDS = 50


def line_runs(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Every shortest run of lines with ``min_words`` words or more.

    Returns text number, run name, first and last line number, in the numbering
    of the text split at line feeds.  Lines without a word do not count.
    """
    data, bounds = text_bytes(texts)
    lines = word_hashes(data, bounds, b"\n")
    word_starts = word_hashes(data, bounds).starts
    text = np.repeat(np.arange(len(texts)), np.diff(lines.first))
    breaks = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    number = breaks[lines.starts] - breaks[bounds[text]]
    n_words = np.diff(np.append(np.searchsorted(word_starts, lines.starts), len(word_starts)))
    full = n_words > 0
    text, number, n_words, name = text[full], number[full], n_words[full], lines.hashes[full]
    n = len(text)
    after = np.cumsum(n_words)
    before = after - n_words
    every = np.arange(n)
    begin = np.concatenate([every, np.searchsorted(before, after - min_words, "right") - 1])
    end = np.concatenate([np.searchsorted(after, before + min_words), every])
    fits = (begin >= 0) & (end < n)
    begin, end = begin[fits], end[fits]
    same = text[begin] == text[end]
    begin, end = np.unique(np.stack([begin[same], end[same]]), axis=1)
    length = end - begin + 1
    run = np.zeros(len(begin), np.uint64)
    size = 1
    while size <= (length.max() if len(length) else 0):
        now = (size <= length) & (length < 2 * size)
        run[now] = mix(name[begin[now]] * numbered(0) + name[end[now] - size + 1] * numbered(1) + length[now].astype(np.uint64))
        name = mix(name * numbered(2) + np.append(name[size:], np.zeros(min(size, n), np.uint64)) * numbered(3))
        size *= 2
    return text[begin], run, number[begin], number[end]


def _runs(min_words: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, run, first, last = line_runs(part.column("text"), min_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run.view(np.int64)), part.column("id").take(pa.array(text)), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    names=["run", "id", "first_line", "last_line"],
                )

    return emit


@F.arrow_udf(T.ArrayType(T.BooleanType()))
def _covered(firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """Per line up to the last one covered: does any of the spans cover it?"""
    masks = []
    for first, last in zip(firsts, lasts, strict=True):
        first, last = np.array(first.as_py()), np.array(last.as_py())
        steps = np.bincount(first, minlength=last.max() + 2) - np.bincount(last + 1, minlength=last.max() + 2)
        masks.append(np.cumsum(steps)[:-1] > 0)
    return pa.array([mask.tolist() for mask in masks], pa.list_(pa.bool_()))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Lines to delete: id and an array that is true at the number of each such line."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    schema = T.StructType(
        [T.StructField("run", T.LongType()), source.schema["id"], T.StructField("first_line", T.IntegerType()), T.StructField("last_line", T.IntegerType())]
    )
    runs = written(source.mapInArrow(_runs(min_words), schema), "runs")
    firsts = (
        runs.groupBy("run")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first_line", "last_line")).alias("kept"))
        .filter("n > 1")
    )
    own = F.col("id") == F.col("kept.id")
    later = (
        runs.join(firsts, "run")
        .withColumn("first_line", F.when(own, F.greatest("first_line", F.col("kept.last_line") + 1)).otherwise(F.col("first_line")))
        .filter("first_line <= last_line")
    )
    spans = later.groupBy("id").agg(F.collect_list(F.struct("first_line", "last_line")).alias("spans"))
    return spans.select("id", _covered(F.col("spans.first_line"), F.col("spans.last_line")).alias("doomed"))


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the later copies of repeated line runs, plus n_removed_lines.

    A run of whole lines with ``min_words`` words or more stays where it
    occurs first, by document id and line, and goes everywhere else, inside
    one document too.  Shorter repeats stay.  A document that only repeats
    earlier ones keeps its row with an empty text.  Null and empty texts,
    shorter texts and rows without an id stay as they are.  Rows that repeat
    an id count as one document and lose the same lines.  Other columns pass
    through; one named n_removed_lines is replaced.
    """
    doomed = written(repeated_lines(docs, id_col, text_col, min_words), "doomed").select(
        F.col("id").alias("_doomed_id"), F.col("doomed").alias("_doomed")
    )
    lines = F.split(F.col(text_col), "\n", -1)
    left = F.filter(lines, lambda line, i: ~F.coalesce(F.get(F.col("_doomed"), i), F.lit(False)))
    joined = docs.join(doomed.hint("merge"), F.col(id_col) == F.col("_doomed_id"), "left")
    return (
        joined.withColumn("n_removed_lines", F.when(F.col("_doomed").isNull(), 0).otherwise(F.size(F.filter("_doomed", lambda gone: gone))))
        .withColumn(text_col, F.when(F.col("_doomed").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")))
        .drop("_doomed_id", "_doomed")
    )
