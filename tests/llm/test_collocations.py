"""Collocations against plain counting of every phrase."""

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shelfrank.llm.collocations import mine_collocations
from shelfrank.llm.count_automaton import CountAutomaton, union


def test_automaton_adds_and_looks_up():
    rng = np.random.default_rng(3)
    shards = [rng.integers(0, 6, (200, 3), dtype=np.uint64) for _ in range(3)]
    counts = collections.Counter(tuple(row) for shard in shards for row in shard.tolist())
    whole = union([CountAutomaton.build(shard, np.ones(200, np.int64)) for shard in shards])
    assert {tuple(row): n for row, n in zip(whole.sequences().tolist(), whole.weights.tolist(), strict=True)} == counts
    asked = rng.integers(0, 8, (300, 3), dtype=np.uint64)
    assert whole.look_up(asked).tolist() == [counts[tuple(row)] for row in asked.tolist()]


def plain_collocations(rows, least, top):
    counts = collections.defaultdict(collections.Counter)
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = set()
    for lang, n in counts.items():
        candidates = [phrase for phrase in n if len(phrase) > 1 and n[phrase] >= least]
        inside = {phrase[i:j] for phrase in candidates for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase) and 100 * n[phrase] >= 80 * n[phrase[i:j]]}
        scored = []
        for phrase in set(candidates) - inside:
            score, cut = min((2_000_000 * n[phrase] // (n[phrase[:k]] + n[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -n[phrase], " ".join(phrase).encode(), n[phrase[:cut]], n[phrase[cut:]]))
        total = sum(times for phrase, times in n.items() if len(phrase) == 1)
        result |= {(lang, k + 1, name.decode(), -a, le, r, total, -s) for k, (s, a, name, le, r) in enumerate(sorted(scored)[:top])}
    return result


def test_equals_plain_counting(spark):
    rng = random.Random(5)
    names = ["New York", "out of the way", "état major", "a a a", "Zürich"]
    rows = []
    for _ in range(300):
        words = [rng.choice(names) if rng.random() < 0.3 else rng.choice("abcdeFGh") + rng.choice(["", ".", ",", "\n", "\x0b", " x"]) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice([" ", "  ", "\t"]).join(words), rng.choice(["en", "fr", None])))
    rows += [(None, "en"), ("", None), ("one text only", "xx"), (" ".join(["long text"] * 20_000), "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("x")).withColumn("words", F.lit(1))
    for least, top in ((30, 2000), (3, 12)):
        found = mine_collocations(docs, least=least, top=top)
        assert {tuple(row) for row in found.collect()} == plain_collocations(rows, least, top)


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert mine_collocations(docs).count() == 0
    assert mine_collocations(docs.limit(0)).count() == 0
