"""Choose documents by how much likelier they are under good text than under all text.

Two generative models read a text byte by byte: each gives the probability of
the next byte after the two before it.  One is counted over documents known to
be good, the other over the whole corpus.  Conditional probabilities keep the
mix of languages out of the comparison.  A third count tells how often a word
repeats the word before it, so that stuttering text looks unlike prose made of
the same letters.

A document's log importance weight is its mean log probability ratio per
n-gram, times the length of a reference passage: weights compare passages of
one length, so a long document is neither favoured nor punished.  Adding
Gumbel noise and taking the largest k values draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.staging import written
from shelfrank.llm.tokens import numbered, slices, text_bytes, word_hashes

NEXT_BITS = 6
BUCKETS = 1 << 18  # hashed contexts times hashed next bytes
REPEATED, FRESH = BUCKETS, BUCKETS + 1  # a word equal to the one before it, any other word
TARGET_ROWS = 20_000
PRIOR_COUNT = 20.0
RARER = 8.0
PASSAGE = 200
TOLERANCE = 0.1  # mean log ratio per n-gram by which a good text may fall behind


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every n-gram of the texts."""
    data, bounds = text_bytes(column)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    code = data.astype(np.uint64)
    n = max(len(data) - 2, 0)
    context = (code[:n] * numbered(0) + code[1 : n + 1] * numbered(1)) >> np.uint64(52)
    following = (code[2 : n + 2] * numbered(2)) >> np.uint64(64 - NEXT_BITS)
    inside = text[:n] == text[2 : n + 2]
    words = word_hashes(data, bounds)
    word_text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    later = word_text[1:] == word_text[:-1]
    repeats = (words.hashes[1:] == words.hashes[:-1])[later]
    bucket = (context << np.uint64(NEXT_BITS) | following)[inside].astype(np.int64)
    return np.concatenate([text[:n][inside], word_text[1:][later]]), np.concatenate([bucket, np.where(repeats, REPEATED, FRESH)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS + 2, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            total += np.bincount(ngrams(part.column("text"))[1], minlength=BUCKETS + 2)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Corpus-wide count of every bucket; at most BUCKETS + 2 rows reach the driver."""
    counts = np.zeros(BUCKETS + 2)
    for row in texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.bucket] = row.n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw conditional probability per bucket.

    Each target distribution is drawn towards the raw one by PRIOR_COUNT
    pseudo-observations, so rare contexts say little.  A context that good
    text hardly knows has no distribution to compare; it counts against a
    text by how much rarer it is there, beyond the RARER that a different mix
    of languages may explain.  Without any target text all ratios are zero.
    """
    context = np.append(np.arange(BUCKETS) >> NEXT_BITS, [BUCKETS >> NEXT_BITS] * 2)
    total = lambda counts: np.bincount(context, counts)[context]
    base = (raw + 0.01) / total(raw + 0.01)
    expected = total(raw) * target.sum() / max(raw.sum(), 1)
    rarer = np.log((total(target) + PRIOR_COUNT) / (expected + PRIOR_COUNT)) + np.log(RARER)
    return np.log((target + PRIOR_COUNT * base) / (total(target) + PRIOR_COUNT) / base) + np.minimum(rarer, 0)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of a text column.

    Texts too short for an n-gram weigh zero, null and empty ones null.
    """

    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        parts = [np.zeros(0)]
        for part in slices(batch, "text"):
            owner, bucket = ngrams(part.column("text"))
            sums = np.bincount(owner, ratios[bucket], minlength=len(part))
            n = np.bincount(owner, minlength=len(part))
            length = np.diff(text_bytes(part.column("text"))[1])
            parts.append(np.where(length > 0, PASSAGE * sums / np.maximum(n, 1), np.nan))
        return pa.array(np.concatenate(parts), from_pandas=True)

    return weigh(text.cast("string"))


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The k-th largest non-null value, found by narrowing an interval.

    Every pass counts the values in 1,000 equal steps of the interval that
    holds the answer, so nothing is sorted and no rows are gathered.
    """
    value = F.col(column)
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or n == 0:
        return None
    if k >= n:
        return low
    above = 0
    while low < high:
        step = (high - low) / 1000
        if low + step == low:
            break
        place = F.least(F.floor((value - F.lit(low)) / F.lit(step)), F.lit(999))
        found = values.filter((value >= low) & (value <= high)).groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r.place):
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def importance_sample(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int | None = None,
    target_rows: int = TARGET_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Add log_weight, priority (weight plus Gumbel noise) and kept to every document.

    ``labels`` names good documents (columns id_col and quality, good is 1);
    the target model is fitted on at most ``target_rows`` of them, chosen by
    a seeded hash.  The raw model and the draw cover all documents.  ``k``
    documents are kept, drawn in proportion to their weights.  By default k is
    the number of documents that fall less than TOLERANCE per n-gram behind the
    raw model: then nearly all good text is kept, and the draw decides only
    among documents near that limit.  Choose a smaller k for a real sample.

    Null and empty texts have no weight and are not kept.
    Equal priorities share their fate, so repeated rows are all kept or all
    dropped.  Without a labelled good document all weights are zero and every
    document with a weight is kept.  Columns of docs named like the added
    ones are replaced; all others pass through.
    """
    chosen = (
        labels.filter((F.col("quality") == 1) & F.col(id_col).isNotNull())
        .select(id_col)
        .orderBy(F.xxhash64(F.col(id_col), F.lit(seed)), id_col)
        .limit(target_rows)
    )
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    good = docs.join(F.broadcast(chosen), id_col, "left_semi").select(F.col(text_col).cast("string").alias("text"))
    ratios = log_ratios(ngram_counts(good), ngram_counts(texts))
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = docs.withColumn("log_weight", log_weight(F.col(text_col), ratios)).withColumn(
        "priority", F.col("log_weight") - F.log(-F.log(uniform))
    )
    priorities = written(scored.select("log_weight", "priority"), "priorities")
    if k is None:
        k = priorities.filter(F.col("log_weight") >= -TOLERANCE * PASSAGE).count()
    least = kth_largest(priorities, "priority", k)
    kept = F.lit(False) if least is None else F.coalesce(F.col("priority") >= F.lit(least), F.lit(False))
    return scored.withColumn("kept", kept)
