"""Token alignment against a plain walk over the byte ranges of both token sequences."""

import collections
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm import token_alignment
from shelfrank.llm.token_alignment import token_groups, with_link_counts
from shelfrank.llm.vocabularies import byte_level, pieces

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(FOLDER is None, reason="TOKENIZER_DIR names no tokenizer files")
TEXTS = [
    None, "", " ", "a", "naïve  façade\n\n\tend ", "the same words twice, the same words twice",
    "<|endoftext|> and </s> are plain text here", "a ▁ sign that one tokenizer takes for a space", "日本語 \U0001f600‍ ½", "ab" * 4000, "the cat sat on the mat", "the cat sat on the mat",
]


@pytest.fixture(scope="module")
def files():
    return f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def ranges(ids, tokens):
    at = 0
    for k in ids:
        yield k, at, at + len(tokens[k])
        at += len(tokens[k])


def plain_alignment(text, files):
    """Token ids of both sides, links, and groups, found by comparing every two byte ranges."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = sentencepiece.SentencePieceProcessor(model_file=files[1]).encode(text) if text else []
    bytes_a, bytes_b = (load(open(path, "rb").read()).tokens for load, path in zip((byte_level, pieces), files, strict=True))
    if not text or b"".join(bytes_b[k] for k in b) != f" {text}".encode():
        return [], [], [], ""
    a_ranges, b_ranges = list(ranges(a, bytes_a)), list(ranges(b, bytes_b))
    links = [(i, j) for i, begin, end in a_ranges for j, start, stop in b_ranges if begin < stop and start < end]
    groups, before = [], 0
    for cut in sorted({end for *_, end in a_ranges} & {end for *_, end in b_ranges}):
        sides = (",".join(str(k) for k, begin, end in side if before <= begin and end <= cut) for side in (a_ranges, b_ranges))
        groups.append("|".join(sides))
        before = cut
    return a, b, links, ";".join(groups)


@pytest.mark.parametrize("common_pairs", [token_alignment.COMMON_PAIRS, 5])
def test_alignment_equals_a_plain_walk(spark, files, monkeypatch, common_pairs):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
    texts = [text if text is None or len(text) < 999 else text[:600] for text in TEXTS]
    wanted = [plain_alignment(text, files) for text in texts]
    counts = collections.Counter(link for _, _, links, _ in wanted for link in set(links))
    best = collections.Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("groups", F.lit(1))
    found = {r.doc_id: r for r in with_link_counts(token_groups(docs, *files), *files).collect()}
    assert len(found) == len(texts)
    for k, (a, b, links, groups) in enumerate(wanted):
        row = found[k]
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (len(a), len(b), len(links), groups)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (row.n_best, row.count_sum) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))


def test_empty_tables_long_texts_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(1, "ab" * 4000), (1, "ab" * 4000), (None, "word")], "doc_id long, text string")
    rows = with_link_counts(token_groups(docs, *files), *files).collect()
    assert len(rows) == 3 and all(r.n_links >= r.n_groups > 0 for r in rows)
    assert with_link_counts(token_groups(docs.limit(0), *files), *files).count() == 0
