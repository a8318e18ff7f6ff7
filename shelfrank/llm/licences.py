"""Find licence notices in documents and name their family.

A softmax regression over word unigrams and bigrams reads every passage and
chooses a licence family or ``unknown``.  It is trained on known notices with
words dropped, numbers changed and other text around them, against passages of
the corpus and sentences that merely use the same words.  Held-out examples
set the temperature that makes its probabilities honest.  A prediction counts
only if the passage also shares most of the words of a notice of that family.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm.licence_notices import FOREIGN, LOOKALIKES, NAMES, NOTICES, UNNAMED
from shelfrank.llm.tokens import slices

UNKNOWN = "unknown"
PASSAGE = 40
BACKGROUND_TEXTS = 300
EXAMPLES = 120
LEAST_PROBABILITY = 0.5
LEAST_SHARED = 0.6
WORD = re.compile(r"[^\W_]+")


class Classifier(NamedTuple):
    families: tuple[str, ...]
    column: dict[str | tuple[str, str], int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


class Wording(NamedTuple):
    """A known notice: its words without numbers, its pairs of neighbours, its length in words."""

    family: str
    words: frozenset[str]
    pairs: frozenset[tuple[str, str]]
    length: int


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def features(words: Sequence[str], column: dict) -> list[int]:
    found = {column[w] for w in words if w in column}
    return sorted(found | {column[pair] for pair in zip(words, words[1:]) if pair in column})


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def shared_words(words: Sequence[str], family: str) -> float:
    """Largest share of a notice's words, numbers aside, that the passage has; 0 if it names another licence."""
    own = set(words)
    may_be_unnamed = family in UNNAMED and "spdx" not in own
    if not own.isdisjoint(FOREIGN.get(family, ())) or (own.isdisjoint(NAMES[family]) and not may_be_unnamed):
        return 0.0
    notices = [{w for w in words_of(n) if not w.isdigit()} for n in NOTICES[family]]
    return max(len(n & own) / len(n) for n in notices)


def fit_classifier(background: Sequence[str], seed: int = 3) -> Classifier:
    """Train on EXAMPLES variants of each notice; ``background`` holds texts of the corpus."""
    rng = random.Random(seed)
    families = (UNKNOWN, *NOTICES)
    passages = [words[k : k + PASSAGE] for text in background for line in text.split("\n") for words in [words_of(line)] for k in range(0, len(words), PASSAGE)]
    plain = [p for p in passages if all(shared_words(p, family) < LEAST_SHARED for family in NOTICES)] or [["text"]]
    examples: list[tuple[list[str], int]] = [(p, 0) for p in rng.sample(plain, min(len(plain), 20 * EXAMPLES))]

    telling = {word for table in (FOREIGN, NAMES) for words in table.values() for word in words}

    def vary(notice: str) -> list[str]:
        words = [str(rng.randint(1, 5)) if w.isdigit() else w for w in words_of(notice) if w in telling or rng.random() > 0.08]
        around = rng.choice(plain)
        cut = rng.choice((0, 0, rng.randint(0, len(around))))
        return [*around[:cut][-12:], *words, *around[cut:][: rng.choice((0, 0, 12))]]

    for k, family in enumerate(families[1:], 1):
        examples += [(vary(rng.choice(NOTICES[family])), k) for _ in range(EXAMPLES)]
    examples += [(vary(rng.choice(LOOKALIKES)), 0) for _ in range(3 * EXAMPLES)]
    rng.shuffle(examples)

    known = [words_of(text) for texts in (*NOTICES.values(), LOOKALIKES) for text in texts]
    column = {name: k for k, name in enumerate(sorted({w for ws in known for w in ws}))}
    column |= {pair: len(column) + k for k, pair in enumerate(sorted({p for ws in known for p in zip(ws, ws[1:])}))}
    x = np.zeros((len(examples), len(column)))
    for row, (words, _) in enumerate(examples):
        x[row, features(words, column)] = 1
    y = np.eye(len(families))[[label for _, label in examples]]
    cut = len(examples) * 4 // 5
    weights, bias = np.zeros((len(column), len(families))), np.zeros(len(families))
    for _ in range(300):
        miss = (_softmax(x[:cut] @ weights + bias) - y[:cut]) / cut
        weights -= 2.0 * (x[:cut].T @ miss + 1e-5 * weights)
        bias -= 2.0 * miss.sum(axis=0)
    held_out = x[cut:] @ weights + bias
    loss = {t: -np.log((_softmax(held_out / t) * y[cut:]).sum(axis=1) + 1e-12).mean() for t in np.geomspace(0.2, 5, 33)}
    return Classifier(families, column, weights, bias, float(min(loss, key=loss.get)))


def classify(words: Sequence[str], model: Classifier) -> tuple[str, float]:
    """Most probable family and its calibrated probability."""
    z = model.weights[features(words, model.column)].sum(axis=0) + model.bias
    p = _softmax(z / model.temperature)
    return model.families[int(p.argmax())], float(p.max())


def _bounds(words: Sequence[str], notice: Wording, begin: int, end: int) -> tuple[int, int]:
    """Where in ``words[begin:end]`` the notice stands: the ends go as long as no word of it is lost or they don't read like it."""
    left = Counter(w for w in words[begin:end] if w in notice.words)
    while end > begin and left[words[end - 1]] != 1:
        left[words[end - 1]] -= 1
        end -= 1
    while begin < end and left[words[begin]] != 1:
        left[words[begin]] -= 1
        begin += 1
    while end - begin > 1 and (words[begin], words[begin + 1]) not in notice.pairs:
        begin += 1
    while end - begin > 1 and (words[end - 2], words[end - 1]) not in notice.pairs:
        end -= 1
    return begin, end


def wrapped_notices(lines: Sequence[Sequence[str]], model: Classifier) -> list[tuple[int, int, str, float, float]]:
    """(first line, last line, family, probability, share) of notices of which no single line holds enough."""
    words = [w for line in lines for w in line]
    number = [k for k, line in enumerate(lines) for _ in line]
    spans: dict[tuple[int, int, str], tuple[float, float]] = {}
    for at in range(0, max(len(words) - PASSAGE // 2, 1), PASSAGE // 2):
        passage = words[at : at + PASSAGE]
        if not passage or number[at] == number[at + len(passage) - 1] or MARKERS.isdisjoint(passage):
            continue
        own = set(passage)
        for notice in WORDINGS:
            if len(notice.words & own) < LEAST_SHARED * len(notice.words):
                continue
            begin, end = _bounds(words, notice, max(at - PASSAGE // 2, 0), min(at + PASSAGE * 3 // 2, len(words)))
            shared = len(notice.words.intersection(words[begin:end])) / len(notice.words)
            if shared < LEAST_SHARED or end - begin > 2 * notice.length or (begin, end, notice.family) in spans:
                continue
            by_line = [notice.words.intersection(lines[k]) for k in range(number[begin], number[end - 1] + 1)]
            if max(map(len, by_line)) < LEAST_SHARED * len(notice.words):
                family, probability = classify(words[begin:end], model)
                if family == notice.family and probability >= LEAST_PROBABILITY and shared_words(words[begin:end], family):
                    spans[begin, end, family] = (probability, shared)
    found, read = [], dict.fromkeys(NOTICES, 0)
    for (begin, end, family), scores in sorted(spans.items()):
        if begin >= read[family]:
            read[family] = end
            found.append((number[begin], number[end - 1], family, *scores))
    return found


def notices_in(text: str, model: Classifier) -> list[tuple[int, str, float, float]]:
    """(line number, family, probability, share of a notice's words) of every notice.

    Lines are read in passages of PASSAGE words that overlap by half, so a
    notice inside a long paragraph is seen too; per line and family the most
    probable passage counts.  Then the whole text is read in such passages
    for notices wrapped over several lines; these count where they begin, and
    lines inside them don't count again.
    """
    found: dict[tuple[int, str], tuple[float, float]] = {}
    lines = [words_of(line) for line in text.split("\n")]
    for number, words in enumerate(lines):
        for at in range(0, max(len(words) - PASSAGE // 2, 1), PASSAGE // 2):
            passage = words[at : at + PASSAGE]
            if any(word in MARKERS for word in passage):
                family, probability = classify(passage, model)
                if family != UNKNOWN and probability >= LEAST_PROBABILITY:
                    shared = shared_words(passage, family)
                    if shared >= LEAST_SHARED:
                        found[number, family] = max(found.get((number, family), (0.0, 0.0)), (probability, shared))
    for first, last, family, *scores in wrapped_notices(lines, model):
        inside = [found.pop((k, family)) for k in range(first, last + 1) if (k, family) in found]
        found[first, family] = max([tuple(scores), *inside])
    return [(number, family, *scores) for (number, family), scores in sorted(found.items())]


def _markers() -> frozenset[str]:
    """Words of which every notice has several, so that a passage without any can't share enough of one."""
    notices = [{w for w in words_of(n) if not w.isdigit()} for texts in NOTICES.values() for n in texts]
    chosen: set[str] = set()
    count = {w: sum(w in n for n in notices) for n in notices for w in n if len(w) > 3 or w in ("cc", "mit", "gpl", "bsd", "mpl")}
    for notice in notices:
        ranked = sorted(notice & count.keys(), key=lambda w: (w not in chosen, -count[w], w))
        need = len(notice) - int(np.ceil(LEAST_SHARED * len(notice))) + 1
        chosen |= set(ranked[:need])
        if len(ranked) < need:
            chosen |= set(sorted(notice - count.keys())[: need - len(ranked)])
    return frozenset(chosen)


MARKERS = _markers()
WORDINGS = tuple(
    Wording(family, frozenset(w for w in words if not w.isdigit()), frozenset(zip(words, words[1:])), len(words))
    for family, notices in NOTICES.items()
    for words in map(words_of, notices)
)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", background_texts: int = BACKGROUND_TEXTS) -> DataFrame:
    """One row per licence notice: id, line_no (from 0), family, probability, shared.

    The classifier is fitted on at most ``background_texts`` texts of the
    corpus, chosen by hash, beside the known notices; every text is scanned
    whole.  Null and empty texts have no notice.  Repeated rows repeat their
    notices.  Other columns are not looked at.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    hashed = source.filter("text is not null").withColumn("hash", F.xxhash64("text"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(background_texts)
    some = hashed.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).orderBy("hash")
    model = fit_classifier([row.text for row in some.collect()])
    id_field = docs.schema[id_col]
    schema = T.StructType([
        id_field, T.StructField("line_no", T.IntegerType()), T.StructField("family", T.StringType()),
        T.StructField("probability", T.DoubleType()), T.StructField("shared", T.DoubleType()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(k, *notice) for k, text in enumerate(part.column("text").to_pylist()) if text for notice in notices_in(text, model)]
                at, line, family, probability, shared = zip(*rows, strict=True) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(at, pa.int64())), pa.array(line, pa.int32()), pa.array(family, pa.string()), pa.array(probability, pa.float64()), pa.array(shared, pa.float64())],
                    names=schema.names,
                )

    return source.mapInArrow(scan, schema)
