"""Align the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes.  Where tokens of both end at the
same byte, the text is cut; between two cuts lies a group.  Two tokens are
linked when they share a byte.  Most groups are one token on each side with
the same bytes, and for these the partner is known beforehand: an array maps
each id of the first vocabulary to the id with the same bytes in the second.
Such links are counted in vectors as long as the vocabulary.  Only the other
links are counted by pair in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm.staging import written
from shelfrank.llm.tokens import slices
from shelfrank.llm.vocabularies import Vocabulary, byte_level, pieces

SLICE_BYTES = 1_000_000
COMMON_PAIRS = 1 << 20

_INTS = T.ArrayType(T.IntegerType())


def same_bytes(first: Vocabulary, second: Vocabulary) -> np.ndarray:
    """For each id of the first vocabulary the id of the same bytes in the second, or -1."""
    ids = {token: k for k, token in reversed(list(enumerate(second.tokens))) if token}
    return np.array([ids.get(token, -1) for token in first.tokens])


def _encoded(vocabulary: Vocabulary, text: str) -> list[int] | None:
    """The text's token ids; None unless they spell a space and the text."""
    ids = vocabulary.encode(text)
    return ids if b"".join(map(vocabulary.tokens.__getitem__, ids)) == f" {text}".encode() else None


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def _group_names(first: np.ndarray, second: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, names: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2``.

    ``names[id, k]`` is an id followed by the k-th of the signs , | ;
    """
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    parts = np.empty(len(first) + len(second), object)
    parts[np.arange(len(first)) + np.searchsorted(group_b, group_a)] = names[first, last_a.astype(int)]
    parts[np.arange(len(second)) + np.searchsorted(group_a, group_b, "right")] = names[second, 2 * last_b.astype(int)]
    ends = ends_a + ends_b
    return ["".join(parts[begin:end].tolist())[:-1] for begin, end in zip(np.append(0, ends[:-1]), ends, strict=True)]


def align(texts: list[str | None], a: Vocabulary, b: Vocabulary, length_a: np.ndarray, length_b: np.ndarray, names: np.ndarray) -> list[pa.Array]:
    """n_a, n_b, n_groups, n_links, groups, and the distinct linked ids (a, b, times) of each text."""
    tokens = []
    for text in texts:
        pair = (_encoded(a, text), _encoded(b, text)) if text else (None, None)
        tokens.append(pair if None not in pair else ([], []))
    n_a, n_b = (np.array([len(pair[side]) for pair in tokens], np.int64) for side in (0, 1))
    first, second = (np.fromiter((k for pair in tokens for k in pair[side]), np.int64) for side in (0, 1))
    end_a, end_b = np.cumsum(length_a[first]), np.cumsum(length_b[second])
    # Every byte position where a token ends closes one link: no token ends inside the bytes that two tokens share.
    end = np.union1d(end_a, end_b)
    at_a, at_b = np.searchsorted(end_a, end), np.searchsorted(end_b, end)
    last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
    ends_a, ends_b = np.cumsum(n_a), np.cumsum(n_b)
    text_of = np.repeat(np.arange(len(texts)), n_a)
    links = np.bincount(text_of[at_a], minlength=len(texts))
    groups = np.bincount(text_of[last_a], minlength=len(texts))
    size = len(length_b)
    code, times = np.unique((text_of[at_a] * len(length_a) + first[at_a]) * size + second[at_b], return_counts=True)
    owner, code = np.divmod(code, len(length_a) * size)
    ends = np.searchsorted(owner, np.arange(len(texts)), "right")
    return [
        pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(links),
        pa.array(_group_names(first, second, last_a, last_b, names, ends_a, ends_b)),
        _lists(code // size, ends), _lists(code % size, ends), _lists(times, ends),
    ]


def token_groups(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text both ways and cut it into groups; one row per row of ``docs``.

    ``groups`` has the ids of each group, ``a1,a2|b1;a3|b2``; ``ids_a``,
    ``ids_b`` and ``times`` are the distinct linked ids and how often the text
    links them.  A null or empty text, and one that either tokenizer doesn't
    keep byte by byte, has no tokens.  Other columns are left out.
    """
    contents = docs.sparkSession.sparkContext.broadcast((Path(byte_vocabulary).read_bytes(), Path(piece_vocabulary).read_bytes()))
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    fields = [(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    fields += [("groups", T.StringType()), ("ids_a", _INTS), ("ids_b", _INTS), ("times", _INTS)]
    schema = T.StructType([source.schema[id_col], *(T.StructField(name, kind) for name, kind in fields)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(contents.value[0]), pieces(contents.value[1])
        length_a, length_b = a.lengths(), b.lengths()
        names = np.array([[f"{k}{sign}" for sign in ",|;"] for k in range(max(len(length_a), len(length_b)))], object)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                columns = align(part.column("text").to_pylist(), a, b, length_a, length_b, names)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=schema.names)

    return source.mapInArrow(encode, schema)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return tuple(batch.column(name).flatten().to_numpy() for name in ("ids_a", "ids_b", "times"))


def link_counts(grouped: DataFrame, partner: np.ndarray) -> tuple[np.ndarray, DataFrame]:
    """In how many texts two ids are linked.

    ``grouped`` is the written result of ``token_groups``.  Links between
    ids of the same bytes come back as a vector over the first vocabulary,
    the others as a table (pair, n) with pair = a * 2^32 + b.
    """

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(partner), np.int64)
        for batch in batches:
            a, b, _ = _flat(batch)
            counts += np.bincount(a[partner[a] == b], minlength=len(partner))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["a", "n"])

    def irregular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, _ = _flat(batch)
            other = partner[a] != b
            pair, n = np.unique((a[other].astype(np.int64) << 32) + b[other], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    links = grouped.select("ids_a", "ids_b", "times")
    sums = links.mapInArrow(regular, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).toArrow()
    vector = np.zeros(len(partner), np.int64)
    vector[sums["a"].to_numpy()] = sums["n"].to_numpy()
    pairs = links.mapInArrow(irregular, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return vector, written(pairs, "linked_pairs")


def with_link_counts(grouped: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Add how well a text's links agree with those of all texts.

    A link counts as many as the texts that link its two ids.  ``count_sum``
    adds these counts over the text's links, and ``n_best`` is the number of
    links whose partner is the most frequent one of the first id, ties
    included.  Both are 0 without links.  ``grouped`` is the result of
    ``token_groups`` with any further columns; the linked ids are dropped.

    Counts of the pairs that make up a millionth of all links are looked up
    where the texts are, so that a frequent pair is never a join key.  There
    can't be more than about a million of them.
    """
    partner = same_bytes(byte_level(Path(byte_vocabulary).read_bytes()), pieces(Path(piece_vocabulary).read_bytes()))
    kept = [name for name in grouped.columns if name not in ("ids_a", "ids_b", "times")]
    grouped = written(grouped.withColumn("_row", F.monotonically_increasing_id()), "token_groups")
    vector, pairs = link_counts(grouped, partner)
    id_a = F.shiftright("pair", 32)
    highest = pairs.groupBy(id_a.alias("a")).agg(F.max("n").alias("n")).toArrow()
    best = vector.copy()
    np.maximum.at(best, highest["a"].to_numpy(), highest["n"].to_numpy())
    least = (pairs.agg(F.sum("n")).first()[0] or 0) / COMMON_PAIRS
    common = pairs.filter(F.col("n") >= least).orderBy("pair").toArrow()
    known = grouped.sparkSession.sparkContext.broadcast((vector, best, common["pair"].to_numpy(), common["n"].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regular, best, pair, n = known.value
        for batch in batches:
            a, b, times = _flat(batch)
            wanted = (a.astype(np.int64) << 32) + b
            at = np.searchsorted(pair, wanted)
            count = np.where(np.append(pair, -1)[at] == wanted, np.append(n, 0)[at], 0)
            count = np.where(partner[a] == b, regular[a], count)
            owner = np.repeat(np.arange(len(batch)), batch.column("ids_a").value_lengths().to_numpy())
            rare = count == 0
            ends = np.cumsum(np.bincount(owner[rare], minlength=len(batch)))
            offsets = pa.array(np.append(0, ends), pa.int32())
            rows = [
                np.bincount(owner, times * (count == best[a]), len(batch)).astype(np.int64),
                np.array([part.sum() for part in np.split(times * count, np.searchsorted(owner, np.arange(1, len(batch))))]),
            ]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values[rare].astype(np.int64))) for values in (wanted, times, best[a])]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *map(pa.array, rows), *lists], names=found.names)

    found = T.StructType(
        [T.StructField(name, T.LongType()) for name in ("_row", "n_best", "count_sum")]
        + [T.StructField(name, T.ArrayType(T.LongType())) for name in ("pair", "times", "best")]
    )
    looked_up = written(grouped.select("_row", "ids_a", "ids_b", "times").mapInArrow(look_up, found), "looked_up")
    rare = looked_up.select("_row", F.explode(F.arrays_zip("pair", "times", "best")).alias("link")).select("_row", "link.*")
    counted = rare.join(pairs.hint("merge"), "pair").select("_row", F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = looked_up.select("_row", "n_best", "count_sum").union(counted).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return grouped.select("_row", *kept).join(sums.hint("merge"), "_row").drop("_row")
