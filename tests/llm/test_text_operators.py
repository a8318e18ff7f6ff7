"""Corpus operators against brute force on small built texts."""

import itertools
import math
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import contaminated
from shelfrank.llm.importance import importance_sample, kth_largest
from shelfrank.llm.licences import find_licences
from shelfrank.llm.line_runs import drop_repeated_runs
from shelfrank.llm import near_duplicates, quality_rules
from shelfrank.llm.near_duplicates import miss_probability, near_duplicate_groups
from shelfrank.llm.quality_rules import rate_documents, text_measures


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def shingle_set(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.randint(60, 200))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.choice((0, 1, 2, len(copy) // 8))):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        x, y = shingle_set(texts[a]), shingle_set(texts[b])
        if len(x & y) >= 0.8 * len(x | y):
            low, high = sorted((label[a], label[b]))
            label = [low if g == high else g for g in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(label))
    assert miss_probability(0.8) < 1e-5


@pytest.mark.parametrize("block_texts", [near_duplicates.BLOCK_TEXTS, 50])
def test_similar_pages_meet_within_a_large_template_family(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rng = random.Random(7)
    template = prose(rng, 320)
    texts = []
    for _ in range(250):
        own = prose(rng, 40)
        texts.append(" ".join(template + own))
        if len(texts) % 5 == 0:
            texts.append(" ".join(template + own[:25] + prose(rng, 15)))
    sets = [shingle_set(text) for text in texts]
    label, links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            links[a] += 1
            links[b] += 1
            low, high = sorted((label[a], label[b]))
            label = [low if g == high else g for g in label]
    assert 20 < sum(links) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.group_id, r.n_links) for r in near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(zip(label, links, strict=True)))


def test_a_line_repeated_often_does_not_part_near_duplicates(spark):
    rng = random.Random(8)
    rows = []
    for k in range(20):
        words, line = prose(rng, 300), prose(rng, 12)
        rows += [(2 * k, " ".join(words + line)), (2 * k + 1, " ".join(words + line * 100))]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {k: k // 2 * 2 for k in range(40)}


def test_line_runs_match_a_search_for_every_run(spark):
    rng = random.Random(2)
    lines = [" ".join(prose(rng, n)) for n in (3, 8, 15, 20, 30, 60)]
    docs = []
    for k in range(40):
        docs.append((k, "\n".join(rng.choice([*lines, "", " ".join(prose(rng, 9))]) for _ in range(rng.randint(1, 9)))))
    seen, expected = {}, {}
    for key, text in docs:
        parts = text.split("\n")
        full = [i for i, line in enumerate(parts) if line.split()]
        gone = set()
        for s, e in itertools.combinations_with_replacement(range(len(full)), 2):
            run = tuple(parts[i] for i in full[s : e + 1])
            if sum(len(line.split()) for line in run) >= 50:
                first_doc, last_line = seen.setdefault(run, (key, full[e]))
                if (first_doc, last_line) != (key, full[e]):
                    begin = full[s] if first_doc != key else max(full[s], last_line + 1)
                    gone |= set(range(begin, full[e] + 1))
        expected[key] = "\n".join(line for i, line in enumerate(parts) if i not in gone)
    result = drop_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_decontamination_needs_consistent_slots(spark):
    item = "My friend Anna buys 12 apples for 3 dollars and then Anna eats 12 apples at home with Bob."
    other_values = "Before. My friend Karl buys 99 apples for 7 euros and then Karl eats 99 apples at home with Eve. After."
    mixed_up = "My friend Karl buys 99 apples for 7 euros and then Eve eats 55 apples at home with Karl."
    docs = spark.createDataFrame([(1, item), (2, other_values), (3, mixed_up), (4, "My friend Anna buys nothing at all today.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(1, 7), (2, 7)}


def test_measures_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = ["", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "é#1\x0b$ \n\n é#1\x0b$ \n"]
    texts += ["\n".join(" ".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(6)) for _ in range(40)]
    found = text_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


@pytest.fixture(scope="module")
def judged_texts(spark):
    """Prose, and prose spoilt in three ways; made up for the test."""
    rng = random.Random(4)
    rows = []
    for k in range(400):
        words = prose(rng, 80)
        bad = k % 8 == 0
        if bad:
            words = [[w.upper() + "!!" for w in words], [w + "$$#" for w in words], [words[i // 20 * 20] for i in range(80)]][k // 8 % 3]
        rows.append((k, " ".join(words) + ".", int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


def test_votes_and_importance_agree_with_the_labels(judged_texts):
    rated = rate_documents(judged_texts.withColumnRenamed("quality", "truth"))
    assert rated.filter("kept != (truth = 1)").count() == 0
    labels = judged_texts.filter("doc_id % 2 = 0").select("doc_id", "quality")
    sampled = importance_sample(judged_texts, labels)
    assert sampled.filter("kept != (quality = 1)").count() <= 4
    assert importance_sample(judged_texts, labels, k=25).filter("kept").count() == 25


def test_a_small_draw_follows_the_weights(spark):
    """Two texts in 4,000 copies each; good text is made of both, but of one a little more often."""
    texts = [" ".join(prose(random.Random(seed), 60)) for seed in (31, 32)]
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(8000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(400) if i % 200], "doc_id long, quality int")
    drawn = importance_sample(docs, labels, k=400).groupBy(F.col("doc_id") % 2).agg(F.first("log_weight").alias("log_weight"), F.count_if("kept").alias("n"))
    first, second = drawn.orderBy(drawn.columns[0]).collect()
    odds = math.exp(first.log_weight - second.log_weight)
    assert 0.1 < odds < 0.9 and first.n + second.n == 400
    assert abs(first.n - 400 * odds / (1 + odds)) < 40  # four standard deviations


def test_kth_largest(spark):
    values = [random.Random(5).gauss(0, 1) * 10**k for k in range(9) for _ in range(1)] + [3.0] * 5 + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    assert [kth_largest(df, "v", k) for k in range(1, len(ordered) + 1)] == ordered


def test_licences_inside_long_paragraphs(spark):
    filler = " ".join(prose(random.Random(6), 300))
    docs = spark.createDataFrame(
        [(1, f"{filler}\nReleased under the MIT License."), (2, f"{filler} This work is licensed under the GNU General Public License, version 2. {filler}"), (3, "The public may visit this museum under the bridge."), (4, filler)],
        "doc_id long, text string",
    )
    assert {(r.doc_id, r.line_no, r.family) for r in find_licences(docs).collect()} == {(1, 1, "MIT"), (2, 0, "GPL")}
    assert find_licences(docs).filter(F.col("probability") < 0.5).count() == 0


def test_licences_wrapped_over_commented_lines(spark):
    gpl = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
    as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify"""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice"""
    code = "\n".join(" ".join(prose(random.Random(9), 8)) for _ in range(30))
    docs, expected = [], set()
    for k, (family, notice) in enumerate((("GPL", gpl), ("MIT", mit), ("BSD", bsd))):
        for width in (40, 70, 80):
            for mark in ("# ", " * ", "// "):
                header = textwrap.fill(" ".join(notice.split()), width, initial_indent=mark, subsequent_indent=mark)
                expected.add((len(docs), 3 + k, family))
                docs.append((len(docs), "\n".join([*[f"{mark}the tool of the house"] * (2 + k), mark, header, code])))
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.family) for r in found) == sorted(expected)


def test_slots_are_judged_in_the_passage_that_has_most_of_them(spark):
    item = "Yesterday Anna gave 5 apples to Boris and then Anna took 3 pears back from Boris. Read the text again. Then write down 1 answer."
    same_build = "Yesterday Clara gave 5 apples to David and then Emil took 3 pears back from Fritz. Read the text again. Then write down 1 answer."
    renamed = "Yesterday Clara gave 7 apples to David and then Clara took 2 pears back from David. Read the text again. Then write down 1 answer."
    docs = spark.createDataFrame([(1, same_build), (2, renamed), (3, item)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {2, 3}


def test_every_pattern_of_votes_has_its_probability(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "text_measures", lambda docs, _: docs)
    monkeypatch.setattr(quality_rules, "vote", lambda rule: F.col(f"vote_{rule}"))
    patterns = list(itertools.product((-1, 0, 1), repeat=len(quality_rules.RULES)))
    schema = ", ".join(["doc_id long", *(f"vote_{rule} int" for rule in quality_rules.RULES)])
    rows = spark.createDataFrame([(k, *votes) for k, votes in enumerate(patterns)], schema)
    monkeypatch.setattr(quality_rules, "written", lambda table, _: table.withColumn("n_words", F.lit(20)).withColumn("n_repeat_words", F.lit(0)))
    wanted = quality_rules.fit_votes([(votes, 1) for votes in patterns])
    found = {r.doc_id: r.quality for r in quality_rules.rate_documents(rows).collect()}
    assert found == pytest.approx({k: wanted[votes] for k, votes in enumerate(patterns)}, abs=1e-6)
