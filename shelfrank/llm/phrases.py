"""Delete words of phrases that occur earlier in the corpus.

A phrase is a window of so many consecutive words.  First the recurring ones
are confirmed, then automata find where each of them occurs:

1. A window is named by the lowest hash of the short runs of words inside it,
   its anchor.  Equal windows have equal anchors, and neighbours mostly share
   one, so counting anchors is cheap.  Only windows with a recurring anchor
   are counted themselves.
2. Documents send the stretches of text that consist of recurring windows, cut
   where the anchor changes.  Of equal stretches one is kept, the earliest.
3. All stretches of an anchor meet in one shard.  The shard's windows are
   compiled into an Aho-Corasick automaton, each with the place where it
   occurs first, and the shard's stretches are streamed through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm.key_filter import key_filter, may_contain
from shelfrank.llm.staging import written
from shelfrank.llm.tokens import mix, numbered, slices, text_bytes, word_hashes

PHRASE_WORDS = 20
SHARD_STRETCHES = 10_000
SLICE_BYTES = 2_000_000


def _later(values: np.ndarray, by: int) -> np.ndarray:
    """values[i + by], and the highest number beyond the end."""
    return np.concatenate([values[by:], np.full(min(by, len(values)), ~np.uint64(0))])


def run_names(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, by doubling."""
    size = 1
    while 2 * size <= width:
        hashes = mix(hashes * numbered(0) + _later(hashes, size) * numbered(1))
        size *= 2
    return mix(hashes * numbered(2) + _later(hashes, width - size) * numbered(3))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` consecutive values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values, _later(values, size))
        size *= 2
    return np.minimum(values, _later(values, width - size))


class Windows:
    """All windows of the texts of a column: their names, anchors and places."""

    def __init__(self, texts: pa.Array, width: int):
        self.data, bounds = text_bytes(texts)
        words = word_hashes(self.data, bounds)
        self.text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        self.first, self.starts, self.width = words.first, np.append(words.starts, len(self.data)), width
        self.short = run_names(words.hashes, width // 2)
        self.name = run_names(words.hashes, width)
        n = len(self.text)
        self.whole = np.arange(n) + width <= words.first[self.text + 1]
        self.anchor = np.where(self.whole, _lowest(self.short, width - width // 2 + 1), np.uint64(0))

    def anchors(self) -> np.ndarray:
        """One name for each short run that is the lowest of some window, equal ones each for itself."""
        span = self.width - self.width // 2 + 1
        highest = ~_lowest(~self.anchor[::-1], span)[::-1]  # of the windows that a short run lies in
        return self.short[(highest == self.short) & (highest > 0)]


def _first_documents(source: DataFrame) -> DataFrame:
    """The first document (id, version) of each text, equal texts being told by 128 bits of hash."""
    return source.groupBy("version", F.xxhash64(F.lit(1), "text").alias("other")).agg(F.min("id").alias("id"))


def _stretches(batch: pa.RecordBatch, w: Windows, wanted: np.ndarray) -> pa.RecordBatch:
    """The stretches of wanted windows, cut where the anchor or the text changes and after ``width`` windows."""
    at = np.flatnonzero(wanted)
    joined = (np.diff(at) == 1) & (w.anchor[at[1:]] == w.anchor[at[:-1]]) & (w.text[at[1:]] == w.text[at[:-1]])
    begins = np.flatnonzero(np.append(True, ~joined)[: len(at)])
    length = np.diff(np.append(begins, len(at)))
    pieces = -(-length // w.width)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    size = np.minimum(np.repeat(length, pieces) - step * w.width, w.width)
    begin = at[np.repeat(begins, pieces) + step * w.width]
    end = begin + size - 1
    owner = w.text[begin]
    everything = w.data.tobytes()
    # The last word ends where the next begins or the text does.
    ends = np.minimum(w.starts[end + w.width], _text_ends(batch)[owner])
    texts = [everything[a:b] for a, b in zip(w.starts[begin].tolist(), ends.tolist(), strict=True)]
    same = mix(w.name[begin] * numbered(4) + w.name[end] * numbered(5) + size.astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(w.anchor[begin].view(np.int64)), pa.array(same.view(np.int64)),
            batch.column("id").take(pa.array(owner)), batch.column("version").take(pa.array(owner)),
            pa.array(begin - w.first[owner], pa.int64()), pa.array(size, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()),
        ],
        names=["anchor", "same", "id", "version", "begin", "size", "text"],
    )


def _text_ends(batch: pa.RecordBatch) -> np.ndarray:
    return text_bytes(batch.column("text"))[1][1:]


def locate(stretches: pa.Table, width: int) -> pa.Table:
    """Words of the shard's stretches that lie in a window which occurs earlier.

    The automaton reads words, not letters: each word is one sign of its alphabet.
    """
    stretches = stretches.sort_by([(name, "ascending") for name in ("id", "version", "begin")])
    signs: dict[bytes, str] = {}
    coded = []
    for text in stretches["text"].to_pylist():
        # Signs start beyond the surrogates' block, which no text may hold.
        coded.append("".join(signs.setdefault(word, chr(0xE000 + len(signs))) for word in text.encode().split()))
    automaton = ahocorasick.Automaton()
    for k, text in enumerate(coded):
        for begin in range(len(text) - width + 1):
            window = text[begin : begin + width]
            if window not in automaton:
                automaton.add_word(window, (k, begin))
    automaton.make_automaton()
    rows, begins = [], []
    for k, text in enumerate(coded):
        for end, origin in automaton.iter(text):
            if origin != (k, end - width + 1):
                rows.append(k)
                begins.append(end - width + 1)
    found = stretches.select(["id", "version", "begin"]).take(pa.array(rows, pa.int64()))
    begin = found["begin"].to_numpy() + np.array(begins, np.int64)
    return pa.table({"id": found["id"], "version": found["version"], "begin": begin, "end": begin + width})


def earlier_phrases(source: DataFrame, width: int) -> DataFrame:
    """Word spans (begin, end) to delete, by document (id, version), of those with columns id, version, text."""
    context = source.sparkSession.sparkContext
    first_copies = context.broadcast(key_filter(_first_documents(source), F.xxhash64("id", "version")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Windows]]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(first_copies.value, batch.column("document").to_numpy().view(np.uint64))))
            for part in slices(batch, "text", SLICE_BYTES):
                yield part, Windows(part.column("text"), width)

    def counted(names: np.ndarray) -> pa.RecordBatch:
        name, n = np.unique(names, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(n)], names=["name", "n"])

    def recurring(names: DataFrame) -> np.ndarray:
        return key_filter(names.groupBy("name").agg(F.sum("n").alias("n")).filter("n > 1"), F.col("name"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, w in windows(batches):
            yield counted(w.anchors())

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, w in windows(batches):
            yield counted(w.name[w.whole & may_contain(known_anchors.value, w.anchor)])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, w in windows(batches):
            yield _stretches(part, w, w.whole & may_contain(known_anchors.value, w.anchor) & may_contain(known_windows.value, w.name))

    texts = source.withColumn("document", F.xxhash64("id", "version"))
    known_anchors = context.broadcast(recurring(texts.mapInArrow(anchors, "name long, n long")))
    known_windows = context.broadcast(recurring(texts.mapInArrow(repeated, "name long, n long")))
    place = [source.schema["id"], *(T.StructField(name, T.LongType()) for name in ("version", "begin"))]
    sent = [*(T.StructField(name, T.LongType()) for name in ("anchor", "same")), *place, T.StructField("size", T.LongType()), T.StructField("text", T.StringType())]
    stretches = written(texts.mapInArrow(send, T.StructType(sent)), "stretches")

    firsts = stretches.groupBy("anchor", "same").agg(F.min(F.struct("id", "version", "begin", "text")).alias("first")).select("anchor", "first.*")
    firsts = written(firsts, "first_stretches")
    shards = firsts.count() // SHARD_STRETCHES + 1
    found = firsts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(
        lambda table: locate(table, width), T.StructType([*place, T.StructField("end", T.LongType())])
    )
    # A later stretch equal to an earlier one goes whole.
    later = stretches.select("id", "version", "begin", "size").join(firsts.select("id", "version", "begin").hint("merge"), ["id", "version", "begin"], "left_anti")
    return found.union(later.select("id", "version", "begin", (F.col("begin") + F.col("size") + width - 1).alias("end")))


def _without(width: int):
    """Delete the words of the spans from each text and join the others by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, kept = [], []
            for text, copy, begins, ends in zip(*(batch.column(name).to_pylist() for name in ("text", "copy", "begins", "ends")), strict=True):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if copy and len(words) >= width:
                    words = []
                elif begins:
                    steps = np.bincount(begins, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
                    words = [word for word, spans in zip(words, np.cumsum(steps).tolist(), strict=False) if not spans]
                kept.append((len(words), b" ".join(words).decode()))
            left, texts = zip(*kept, strict=True) if kept else ((), ())
            removed = pa.array(np.array(n_words, np.int64) - np.array(left, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), removed, pa.array(texts, pa.string())], names=[batch.schema.names[0], "n_words", "n_removed", "kept_text"])

    return cut


def drop_earlier_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = PHRASE_WORDS) -> DataFrame:
    """Per row of ``docs``: its id, n_words, n_removed, and kept_text, the words that stay.

    A word goes if it lies in a window of ``width`` words that also begins
    earlier: in a document with a smaller id, or further up in the same one.
    Windows are judged on the texts as given.  Null texts count as empty, and
    shorter texts lose nothing.  Rows equal in id and text are one document
    and keep the same words; of different texts with one id, either comes
    first.  Rows without an id lose nothing and take nothing from others.
    Long texts are searched whole.  An empty table gives no rows.
    """
    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    searched = source.filter("id is not null and text is not null")
    spans = written(earlier_phrases(searched, width), "spans").groupBy("id", "version").agg(
        F.collect_list(F.col("begin")).alias("begins"), F.collect_list(F.col("end")).alias("ends")
    )
    firsts = _first_documents(searched).select("id", "version", F.lit(True).alias("first"))
    joined = source.join(spans.hint("merge"), ["id", "version"], "left").join(firsts.hint("merge"), ["id", "version"], "left")
    copy = F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("first").isNull()
    fields = [docs.schema[id_col], *(T.StructField(name, T.LongType()) for name in ("n_words", "n_removed")), T.StructField("kept_text", T.StringType())]
    return joined.select(F.col("id").alias(id_col), "text", copy.alias("copy"), "begins", "ends").mapInArrow(_without(width), T.StructType(fields))
