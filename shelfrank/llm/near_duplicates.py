"""Groups of near-duplicate texts, found with ProbMinHash signatures.

A text is the set of its runs of five words.  Every run sends "arrivals" at
exponential times, and each arrival lands in a random register; a register
belongs to the run that reaches it first.  A run stops as soon as its clock
passes the latest register, so long texts cost little more than one arrival
per run.  Two texts agree in a register with the probability Jaccard
similarity of their sets.  All runs weigh the same, however often they occur:
then that is the share of runs in common, by which texts are also compared.

Steps: copies of one text are folded into one representative; signatures are
cut into bands, and texts that share a band meet; every two texts that meet
are compared exactly, many at once; those at or above the threshold are
joined into groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm.staging import written
from shelfrank.llm.tokens import Words, mix, numbered, slices, text_bytes, word_hashes

SHINGLE_WORDS = 5
BANDS = 24
BAND_REGISTERS = 4
BLOCK_TEXTS = 2048
BLOCK_WORDS = 2_000_000
RARE = 8
COLUMNS = 1024


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words of each text.

    Returns (text number, run hash, occurrences), ordered by text and hash.  A
    text of fewer words has one run, all its words; a text without words none.
    """
    n = len(words.hashes)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        later = words.hashes[k:] * numbered(k)
        total[: n - k] += np.where(text[k:] == text[: n - k], later, np.uint64(0))
    place = np.arange(n) - words.first[text]
    starts = (place == 0) | (place <= counts[text] - width)
    text, total = text[starts], mix(total[starts])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    at = np.flatnonzero(new)
    return text[at], total[at], np.diff(np.append(at, len(text)))


def prob_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """Signatures (texts x registers): the element that reaches each register first."""
    earliest = np.full(n_texts * registers, np.inf)
    owner = np.zeros(n_texts * registers, np.uint64)
    clock = np.zeros(len(element))
    active = np.arange(len(element))
    last = np.full(n_texts, np.inf)
    arrival = 0
    while len(active):
        draw = mix(element[active] + numbered(arrival))
        uniform = ((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53
        clock[active] -= np.log(uniform) / weight[active]
        slot = text[active] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        time = clock[active]
        wins = np.flatnonzero(time < earliest[slot])
        wins = wins[np.argsort(-time[wins], kind="stable")]  # of several arrivals in a slot, the earliest is written last
        earliest[slot[wins]] = time[wins]
        owner[slot[wins]] = element[active[wins]]
        touched = np.unique(text[active])
        last[touched] = earliest.reshape(n_texts, registers)[touched].max(axis=1)
        active = active[clock[active] < last[text[active]]]
        arrival += 1
    return owner.reshape(n_texts, registers)


def _copy_keys(words: Words) -> pa.Array:
    """A key that texts with the same words in the same order share; null without words."""
    pieces = zip(words.first[:-1], words.first[1:], strict=True)
    return pa.array([hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in pieces], pa.binary())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = word_hashes(*text_bytes(part.column("text")))
            text, element, _ = shingles(words)
            signature = prob_min_hash(text, element, np.ones(len(text)), len(part), BANDS * BAND_REGISTERS)
            bands = np.zeros((len(part), BANDS), np.uint64)
            for k in range(BAND_REGISTERS):
                bands = mix(bands + signature[:, k::BAND_REGISTERS] * numbered(k))
            bands += np.arange(BANDS, dtype=np.uint64) * numbered(BAND_REGISTERS)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    _copy_keys(words),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(part) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())
                    ),
                ],
                names=["id", "copy_key", "n_words", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = word_hashes(*text_bytes(part.column("text")))
            text, element, _ = shingles(words)
            ends = np.searchsorted(text, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [_copy_keys(words), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(element.view(np.int64)))],
                names=["copy_key", "shingles"],
            )


def common_elements(text: np.ndarray, element: np.ndarray, n_texts: int) -> np.ndarray:
    """How many elements every two of the texts have in common (texts x texts, diagonal unset).

    (text, element) are distinct and ordered by text.  Elements of a few
    texts are counted pair by pair, the others by a matrix product.
    """
    order = np.argsort(element, kind="stable")
    text, element = text[order], element[order]
    _, column, count = np.unique(element, return_inverse=True, return_counts=True)
    common = np.zeros((n_texts, n_texts), np.float32)
    rare = count[column] <= RARE
    few, owner = column[rare], text[rare]
    for step in range(1, RARE):
        same = np.flatnonzero(few[step:] == few[:-step])
        np.add.at(common, (owner[same], owner[same + step]), 1)
    common += common.T
    _, column = np.unique(column[~rare], return_inverse=True)
    text = text[~rare]
    for begin in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(column, (begin, begin + COLUMNS))
        has = np.zeros((n_texts, COLUMNS), np.float32)
        has[text[low:high], column[low:high] - begin] = 1
        common += has @ has.T
    return common


def _spanning_roots(near: np.ndarray) -> np.ndarray:
    """For each node of a symmetric adjacency matrix, the first node that it is connected with."""
    root = np.arange(len(near))
    unseen = np.ones(len(near), bool)
    for k in range(len(near)):
        front = np.array([k]) if unseen[k] else np.zeros(0, int)
        while len(front):
            unseen[front] = False
            root[front] = k
            front = np.flatnonzero(near[front].any(axis=0) & unseen)
    return root


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Compare the texts of one band, or of two of its blocks, that share no earlier band.

    Every two texts are thus compared once, in the first band they share.
    Returns for each text with similar ones (a: its id, b: the id of a text
    it is connected with, n: how many are similar).
    """
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    wanted = ~np.eye(len(table), dtype=bool)
    if table["low"][0] != table["high"][0]:
        block = table["block"].to_numpy()
        wanted &= block[:, None] != block
    for k in range(table["place"][0].as_py()):
        wanted &= bands[:, k, None] != bands[:, k]
    rows = np.flatnonzero(wanted.any(axis=1))
    wanted = wanted[np.ix_(rows, rows)]
    sets = table["shingles"].combine_chunks().take(pa.array(rows))
    size = sets.value_lengths().to_numpy()
    common = common_elements(np.repeat(np.arange(len(rows)), size), sets.flatten().to_numpy(), len(rows))
    near = wanted & (common / (size[:, None] + size - common) >= threshold)
    n = near.sum(axis=1)
    linked = np.flatnonzero(n)
    ids = table["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(rows[linked])), "b": ids.take(pa.array(rows[_spanning_roots(near)[linked]])), "n": pa.array(n[linked], pa.int64())})


def connected_groups(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``links`` has columns a and b.  Every round gives a node the smallest
    label among its neighbours and then the label of that label, so chains
    shorten by half; each round's labels are written, and the rounds end when
    none changes.  Returns node, label.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("label")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(seen, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = written(nearer.join(jump, "label", "left").select("node", "old", F.least("label", "further").alias("label")), "labels")
        changed = new.filter("label < old").limit(1).count()
        labels = new.select("node", "label")
        if not changed:
            return labels


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: its id, group id, and how many texts its own was found similar to.

    The group id is the smallest document id of the group.  Documents with
    the same words in the same order are copies and always share a group.
    A text of one to four words equals only its copies.  Null texts and texts
    without words are like nothing: the group is the document itself.  Rows
    that repeat an id with another text are kept apart by text; a null id
    never names a group that has another id.  Other columns are not looked at.

    Returns id_col, group_id, n_links.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("copy_key", T.BinaryType()), T.StructField("n_words", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    signed = written(source.mapInArrow(_sign, schema), "signatures")
    texts = written(
        signed.filter("copy_key is not null")
        .groupBy("copy_key")
        .agg(F.min("id").alias("id"), F.first("n_words").alias("n_words"), F.first("bands").alias("bands"))
        .filter("id is not null"),
        "texts",
    )
    links = similar_texts(source, texts, threshold)
    groups = connected_groups(links.filter("a != b"))
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    classes = groups.join(degree, "node").withColumnRenamed("node", "first_id")
    firsts = texts.select("copy_key", F.col("id").alias("first_id")).join(classes, "first_id", "left")
    return signed.select("id", "copy_key").join(firsts, "copy_key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("label", "first_id", "id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def similar_texts(source: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Compare all distinct texts that share a band; one row (a, b, n) per text and band with similar ones.

    ``n`` of the texts are similar to text a and were not counted in another
    row; the links a - b connect all similar texts, in as many rows as there
    are texts, not pairs.  Of bands with the same members one is read.  A
    large band is cut into blocks, and every two blocks are compared in a
    task of their own, so its size doesn't bound what a task must hold.
    """
    buckets = texts.select("copy_key", "id", "n_words", F.posexplode("bands").alias("place", "band"))
    members = buckets.groupBy("place", "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("words"), F.bit_xor(F.xxhash64("copy_key")).alias("members")
    )
    first = members.filter("n > 1").groupBy("n", "members").agg(F.min(F.struct("place", "band", "words")).alias("first"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("first.words") / BLOCK_WORDS)).cast("long")
    shared = first.select("first.band", F.least("n", blocks).alias("blocks"))
    meetings = written(buckets.join(shared, "band").drop("n_words"), "meetings")
    # The wanted ids grow with the corpus, so the join is a merge at every size.
    wanted = meetings.select("id").distinct().hint("merge")
    schema = T.StructType([T.StructField("copy_key", T.BinaryType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = source.join(wanted, "id", "left_semi").mapInArrow(_shingle_sets, schema).dropDuplicates(["copy_key"])
    sets = written(sets.join(texts.select("copy_key", "bands").hint("merge"), "copy_key"), "shingles")
    block = F.pmod(F.xxhash64("copy_key"), "blocks")
    dealt = meetings.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = dealt.select("copy_key", "id", "place", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    id_type = source.schema["id"].dataType
    found = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("n", T.LongType())])

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, threshold)

    return written(met.join(sets.hint("merge"), "copy_key").groupBy("band", "low", "high").applyInArrow(compare, found), "similar")


def miss_probability(similarity: float) -> float:
    """How likely two texts of this similarity share no band at all."""
    return math.pow(1 - similarity**BAND_REGISTERS, BANDS)
