"""Find phrases whose words occur together more often than their parts suggest.

Phrases of one word are counted first, then those of two, three and four; a
longer phrase can only be frequent if both shorter ones inside it are, so all
others are left out early.  Each shard of documents compiles its phrases into
count automata, one for every range of beginnings; the automata of a range are
united and their weights added.  At last, each phrase looks up the parts that
a cut leaves in the automata of their ranges.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm.count_automaton import CountAutomaton, union
from shelfrank.llm.key_filter import key_filter, may_contain
from shelfrank.llm.staging import written
from shelfrank.llm.tokens import mix, numbered, slices, text_bytes, word_hashes

LONGEST = 4
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
RANGE_LETTERS = 16_000_000
WORD_COPIES = 8

_PHRASE = "lang string, part int, name long, words array<long>, n long"


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def longer_name(name: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The name of a phrase with one more word."""
    return mix(name * numbered(0) + word * numbered(1))


def language_name(lang: str) -> np.uint64:
    """The name of an empty phrase in a language."""
    return np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)[0]


def range_of(words: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each phrase, by its first two words."""
    beginning = mix(words[:, 0])
    if words.shape[1] > 1:
        beginning = mix(beginning + words[:, 1])
    return (beginning % np.uint64(ranges)).astype(np.int64)


def _names(languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    known = np.array([language_name(lang) for lang in coded.dictionary.to_pylist()], np.uint64)
    return known[coded.indices.to_numpy()]


def phrases_of(batch: pa.RecordBatch, size: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The batch's distinct phrases of ``size`` words whose shorter ones may be frequent.

    Returns names, words (a row each), row of a text that has it, occurrences.
    """
    data, bounds = text_bytes(batch.column("text"))
    words = word_hashes(lower_case(data), bounds, PIECE_ENDS + b" \t")
    text = np.repeat(np.arange(len(batch)), np.diff(words.first))
    is_end = np.zeros(256, bool)
    is_end[list(PIECE_ENDS)] = True
    piece = np.cumsum(is_end[data])[words.starts] if len(text) else text
    name, shorter = _names(batch.column("lang"))[text], None
    for k in range(size):
        name, shorter = longer_name(name[: len(text) - k], words.hashes[k:]), name
    last = max(len(text) - size + 1, 0)
    ahead = slice(size - 1, size - 1 + last)
    whole = (text[:last] == text[ahead]) & (piece[:last] == piece[ahead])
    if frequent is not None:
        likely = may_contain(frequent, shorter)
        whole &= likely[:last] & likely[1 : last + 1]
    at = np.flatnonzero(whole)
    name, first, n = np.unique(name[:last][at], return_index=True, return_counts=True)
    at = at[first]
    return name, np.stack([words.hashes[at + k] for k in range(size)], axis=1), text[at], n


def count_phrases(source: DataFrame, size: int, frequent: np.ndarray | None, ranges: int, least: int) -> DataFrame:
    """Phrases of ``size`` words with ``least`` occurrences or more in their language.

    ``source`` has columns lang and text.  Returns lang, part (the range), name,
    words and n.  For single words, one row a range without words has the
    number of all words in it.
    """
    known = source.sparkSession.sparkContext.broadcast(frequent)

    def compile_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slices(batch, "text"):
                _, words, text, n = phrases_of(shard, size, known.value)
                languages = shard.column("lang").dictionary_encode()
                place = languages.indices.to_numpy()[text].astype(np.int64) * ranges + range_of(words, ranges)
                order = np.argsort(place, kind="stable")
                places, begins = np.unique(place[order], return_index=True)
                automata = [pickle.dumps(CountAutomaton.build(words[at], n[at])) for at in np.split(order, begins[1:]) if len(at)]
                yield pa.RecordBatch.from_arrays(
                    [languages.dictionary.take(pa.array(places // ranges)), pa.array(places % ranges, pa.int32()), pa.array(automata, pa.binary())],
                    names=["lang", "part", "automaton"],
                )

    def unite(table: pa.Table) -> pa.Table:
        whole = union([pickle.loads(automaton) for automaton in table["automaton"].to_pylist()])
        keep = whole.weights >= least
        words, n = whole.sequences()[keep], whole.weights[keep]
        lang = table["lang"][0].as_py()
        name = np.full(len(n), language_name(lang))
        for column in words.T:
            name = longer_name(name, column)
        lists = words.view(np.int64).tolist()
        if size == 1:
            lists, n, name = [*lists, []], np.append(n, whole.weights.sum()), np.append(name, np.uint64(0))
        return pa.table(
            {
                "lang": pa.array([lang] * len(n), pa.string()), "part": pa.array([table["part"][0].as_py()] * len(n), pa.int32()),
                "name": pa.array(name.view(np.int64)), "words": pa.array(lists, pa.list_(pa.int64())), "n": pa.array(n, pa.int64()),
            }
        )

    automata = source.mapInArrow(compile_shards, "lang string, part int, automaton binary")
    return written(automata.groupBy("lang", "part").applyInArrow(unite, _PHRASE), f"phrases_{size}")


def _rows(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().view(np.uint64).reshape(-1, size)


def part_counts(phrases: DataFrame, ranges: int) -> DataFrame:
    """For every phrase of two words or more and every cut: name, cut, and the counts l and r of both parts.

    Frequent words are part of many phrases, so their automata are copied and
    the questions spread over the copies.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("words").value_lengths().to_numpy()
            for size in range(2, LONGEST + 1):
                rows = batch.filter(pa.array(length == size))
                words = _rows(rows.column("words"), size)
                for cut in range(1, size):
                    for right, part in enumerate((words[:, :cut], words[:, cut:])):
                        one = part.shape[1] == 1
                        yield pa.RecordBatch.from_arrays(
                            [
                                rows.column("lang"), pa.array(range_of(part, ranges), pa.int32()),
                                pa.array(rows.column("name").to_numpy() % WORD_COPIES * one, pa.int32()), pa.array(np.full(len(rows), part.shape[1]), pa.int32()),
                                rows.column("name"), pa.array(np.full(len(rows), cut), pa.int32()), pa.array(np.full(len(rows), bool(right))),
                                pa.array(part.view(np.int64).tolist() if len(rows) else [], pa.list_(pa.int64())),
                            ],
                            names=["lang", "part", "copy", "size", "name", "cut", "is_right", "words"],
                        )

    def answer(questions: pa.Table, counted: pa.Table) -> pa.Table:
        size = (questions if len(questions) else counted)["size"][0].as_py()
        automaton = CountAutomaton.build(_rows(counted["words"], size), counted["n"].to_numpy())
        n = automaton.look_up(_rows(questions["words"], size))
        return questions.select(["name", "cut", "is_right"]).append_column("n", pa.array(n, pa.int64()))

    group = ["lang", "part", "copy", "size"]
    questions = phrases.mapInArrow(ask, "lang string, part int, copy int, size int, name long, cut int, is_right boolean, words array<long>")
    copies = F.when(F.size("words") == 1, F.sequence(F.lit(0), F.lit(WORD_COPIES - 1))).otherwise(F.array(F.lit(0)))
    counted = phrases.filter(F.size("words").between(1, LONGEST - 1)).select("lang", "part", F.explode(copies).alias("copy"), F.size("words").alias("size"), "words", "n")
    answers = questions.groupBy(*group).cogroup(counted.groupBy(*group)).applyInArrow(answer, "name long, cut int, is_right boolean, n long")
    return answers.groupBy("name", "cut").agg(F.sum(F.when(~F.col("is_right"), F.col("n"))).alias("l"), F.sum(F.when(F.col("is_right"), F.col("n"))).alias("r"))


def most_frequent_container(phrases: DataFrame) -> DataFrame:
    """Name of each phrase that lies inside a longer one, and the count of the most frequent of those."""

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("words").value_lengths().to_numpy()
            for size in range(3, LONGEST + 1):
                rows = batch.filter(pa.array(length == size))
                words, start = _rows(rows.column("words"), size), _names(rows.column("lang"))
                for begin in range(size - 1):
                    name = longer_name(start, words[:, begin])
                    for column in words[:, begin + 1 : size if begin else size - 1].T:
                        name = longer_name(name, column)
                        yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), rows.column("n")], names=["name", "n"])

    return phrases.mapInArrow(inside, "name long, n long").groupBy("name").agg(F.max("n").alias("longer"))


def spelled(source: DataFrame, words: DataFrame) -> DataFrame:
    """The spelling of the named words (column word): word, spelling."""
    known = source.sparkSession.sparkContext.broadcast(key_filter(words, F.col("word")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                data = lower_case(data)
                found = word_hashes(data, bounds, PIECE_ENDS + b" \t")
                names, first = np.unique(found.hashes, return_index=True)
                new = may_contain(known.value, names) & ~np.isin(names, seen)
                names, first = names[new], first[new]
                seen = np.union1d(seen, names)
                everything = data.tobytes()
                text_end = bounds[np.searchsorted(bounds, found.starts[first], "right")]
                ends = np.minimum(np.append(found.starts, len(data))[first + 1], text_end)
                texts = [everything[a:b].rstrip(PIECE_ENDS + b" \t") for a, b in zip(found.starts[first].tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())], names=["word", "spelling"])

    return source.mapInArrow(spell, "word long, spelling string").join(words.distinct().hint("merge"), "word").groupBy("word").agg(F.min("spelling").alias("spelling"))


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000, contained_percent: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of two to four words, by how firmly their words belong together.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases
    never cross such a cut.  A phrase that occurs a times, cut into parts that
    occur l and r times, scores floor(2000000 a / (l + r)); its lowest-scoring
    cut counts, on ties the first.  Phrases with fewer than ``least``
    occurrences are no candidates, and those go that lie inside a longer
    candidate with ``contained_percent`` % of their occurrences or more.

    Returns lang, rank, phrase, a, l, r, n (the language's words) and score.
    Null texts are empty, a null language is ``und``, repeated rows count each
    time, long texts whole.  A table without frequent phrases gives no rows.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    ranges = (source.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_LETTERS + 1
    counted, frequent = [], None
    for size in range(1, LONGEST + 1):
        counted.append(count_phrases(source, size, frequent, ranges, least))
        frequent = key_filter(counted[-1].filter(F.size("words") > 0), F.col("name"))
    phrases = counted[0].union(counted[1]).union(counted[2]).union(counted[3]).filter(F.size("words") > 0)
    longer = phrases.filter(F.size("words") > 1)

    exact = F.expr("cast(2000000 as decimal(7)) * cast(n as decimal(20)) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    cuts = part_counts(phrases, ranges).join(longer.select("name", "n").hint("merge"), "name").withColumn("score", exact)
    scores = cuts.groupBy("name").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    candidates = longer.join(most_frequent_container(phrases).hint("merge"), "name", "left")
    candidates = candidates.filter(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20)") < contained_percent * F.col("n").cast("decimal(20)")))
    scored = candidates.join(scores.hint("merge"), "name").select("name", "lang", "words", F.col("n").alias("a"), "best.l", "best.r", "best.score")
    # All phrases that tie with the last are kept until their spelling decides.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = written(scored.withColumn("rank", F.rank().over(by_score)).filter(F.col("rank") <= top).drop("rank"), "scored_phrases")

    parts = first.select("name", F.posexplode("words").alias("place", "word"))
    spelling = parts.join(spelled(source, parts.select("word")).hint("merge"), "word").groupBy("name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "spelling"))), lambda part: part["spelling"]), " ").alias("phrase")
    )
    totals = counted[0].filter(F.size("words") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = first.join(spelling, "name").join(totals, "lang").withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
