"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads, for each
block, the tags and class names it stands in, its hashed words and a few
proportions, and says whether the block belongs to the article.  It sees the
whole page from both ends, so a block is judged by its surroundings too.

The network is small and written in numpy.  It is trained on example pages
within seconds, from a fixed seed, where the query starts; the tasks get its
weights.
"""

from __future__ import annotations

import functools
import random
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfrank.llm.example_pages import example_page
from shelfrank.llm.page_blocks import Block, text_blocks
from shelfrank.llm.tokens import slices, text_bytes, word_hashes

PATH_BUCKETS = 512
WORD_BUCKETS = 256
NUMBERS = 3
UNITS = 12
TRAINING_PAGES = 1_200
EPOCHS = 12


@functools.lru_cache(maxsize=100_000)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_BUCKETS


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """One row per block: tag-path counts, shares of hashed words, length, link share, words per stop."""
    x = np.zeros((len(blocks), PATH_BUCKETS + WORD_BUCKETS + NUMBERS), np.float32)
    if not blocks:
        return x
    rows = np.repeat(np.arange(len(blocks)), [len(b.path) for b in blocks])
    np.add.at(x, (rows, [_bucket(name) for b in blocks for name in b.path]), 1.0)
    words = word_hashes(*text_bytes(pa.array([b.text.lower() for b in blocks])))
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(blocks)), counts)
    column = PATH_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    np.add.at(x, (owner, column), (1.0 / np.maximum(counts, 1))[owner])
    x[:, PATH_BUCKETS:-NUMBERS] **= 0.5  # a row of length one, whether its words differ or not
    x[:, -3] = np.log1p(counts) / 3
    x[:, -2] = [b.linked for b in blocks]
    x[:, -1] = [b.text[-1] in ".!?" for b in blocks]
    return x


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * z) + 1)


def _run(inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """LSTM over (time, page, 4 * UNITS) gate inputs; returns all states, and what the way back needs."""
    steps, pages, _ = inputs.shape
    h = c = np.zeros((pages, UNITS), np.float32)
    out, trace = np.zeros((steps, pages, UNITS), np.float32), []
    for t in range(steps):
        gates = inputs[t] + h @ recurrent
        soft = _sigmoid(gates[:, : 3 * UNITS])
        i, f, o, g = soft[:, :UNITS], soft[:, UNITS : 2 * UNITS], soft[:, 2 * UNITS :], np.tanh(gates[:, 3 * UNITS :])
        if keep:
            trace.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = o * np.tanh(c)
        out[t] = h
    return out, trace


def _run_back(error: np.ndarray, recurrent: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of the recurrent weights."""
    steps, pages, _ = error.shape
    d_inputs, d_recurrent = np.zeros((steps, pages, 4 * UNITS), np.float32), np.zeros_like(recurrent)
    dh = dc = np.zeros((pages, UNITS), np.float32)
    for t in range(steps - 1, -1, -1):
        h, c, i, f, o, g = trace[t]
        squashed = np.tanh(f * c + i * g)
        dh = dh + error[t]
        dc = dc + dh * o * (1 - squashed**2)
        d = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
        d_inputs[t], d_recurrent = d, d_recurrent + h.T @ d
        dh, dc = d @ recurrent.T, dc * f
    return d_inputs, d_recurrent


def _padded(lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (time, page) of the blocks, forwards and backwards; -1 past a page's end."""
    lengths = np.asarray(lengths)
    begin = np.cumsum(lengths) - lengths
    t = np.arange(lengths.max())[:, None]
    inside = t < lengths
    return np.where(inside, begin + t, -1), np.where(inside, begin + lengths - 1 - t, -1)


def score_blocks(model: dict[str, np.ndarray], x: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Log odds that each block belongs to its page's article."""
    score = np.full(len(x), model["bias"][0])
    for side, rows in enumerate(_padded(lengths)):
        gates = np.vstack([x @ model[f"in{side}"], np.zeros((1, 4 * UNITS), np.float32)])
        states, _ = _run(gates[rows], model[f"own{side}"])
        real = rows >= 0
        score[rows[real]] += states[real] @ model[f"out{side}"]
    return score


@functools.lru_cache(maxsize=1)
def trained_model(seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the labeller on TRAINING_PAGES example pages with Adam; the same weights every time."""
    draw, rng = random.Random(seed), np.random.default_rng(seed)
    pages = []
    for _ in range(TRAINING_PAGES):
        before, article, after = example_page(draw)
        blocks = text_blocks(before + article + after)
        first, last = len(text_blocks(before)), len(text_blocks(before + article))
        pages.append((block_features(blocks), np.array([first <= k < last for k in range(len(blocks))], np.float32)))
    width = PATH_BUCKETS + WORD_BUCKETS + NUMBERS
    model = {"bias": np.zeros(1, np.float32)}
    for side in (0, 1):
        model[f"in{side}"] = rng.normal(0, 0.1, (width, 4 * UNITS)).astype(np.float32)
        model[f"own{side}"] = rng.normal(0, 0.2, (UNITS, 4 * UNITS)).astype(np.float32)
        model[f"out{side}"] = rng.normal(0, 0.2, UNITS).astype(np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.012 * (1 - epoch / EPOCHS)
        order = rng.permutation(len(pages))
        for at in range(0, len(order), 30):
            batch = [pages[k] for k in order[at : at + 30]]
            x, y = np.vstack([p[0] for p in batch]), np.concatenate([p[1] for p in batch])
            x = x * (rng.random(x.shape) > 0.05)  # no single name or word may decide alone
            score, runs = np.full(len(x), model["bias"][0]), []
            for side, rows in enumerate(_padded([len(p[1]) for p in batch])):
                gates = np.vstack([x @ model[f"in{side}"], np.zeros((1, 4 * UNITS), np.float32)])
                states, trace = _run(gates[rows], model[f"own{side}"], keep=True)
                real = rows >= 0
                score[rows[real]] += states[real] @ model[f"out{side}"]
                runs.append((rows, real, states, trace))
            miss = (_sigmoid(score) - y) / len(y)
            slope = {"bias": np.array([miss.sum()])}
            for side, (rows, real, states, trace) in enumerate(runs):
                back = np.where(real, miss[rows], 0)[..., None]
                slope[f"out{side}"] = (states * back).sum(axis=(0, 1))
                d_gates, slope[f"own{side}"] = _run_back(back * model[f"out{side}"], model[f"own{side}"], trace)
                slope[f"in{side}"] = x[rows[real]].T @ d_gates[real]
            step += 1
            for name, grad in slope.items():
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad**2
                model[name] = (model[name] - rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def main_texts(pages: Sequence[str | None], model: dict[str, np.ndarray]) -> list[str]:
    """The article of each page: its blocks joined by empty lines."""
    texts = [""] * len(pages)
    parsed = [(k, blocks) for k, html in enumerate(pages) if html and (blocks := text_blocks(html))]
    parsed.sort(key=lambda p: len(p[1]))  # pages of like length run together
    at = 0
    while at < len(parsed):
        to = at + 1
        while to < len(parsed) and to - at < 256 and (to - at + 1) * len(parsed[to][1]) <= 6_000:
            to += 1
        group, at = parsed[at:to], to
        scores = score_blocks(model, block_features([b for _, blocks in group for b in blocks]), [len(blocks) for _, blocks in group])
        begin = 0
        for k, blocks in group:
            own = scores[begin : begin + len(blocks)]
            texts[k] = "\n\n".join(b.text for b, s in zip(blocks, own, strict=True) if s > 0)
            begin += len(blocks)
    return texts


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the html column by text and n_chars (code points).

    Null, empty and textless pages get an empty text.  A page of any length is
    read whole.  Repeated rows give repeated results.  Other columns pass
    through, except that text and n_chars are replaced.
    """
    rest = [f for f in pages.schema.fields if f.name not in (html_col, "text", "n_chars")]
    schema = T.StructType([*rest, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    model = trained_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                texts = main_texts(part.column(html_col).to_pylist(), model)
                columns = [part.column(f.name) for f in rest]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=schema.names)

    return pages.select(*[f.name for f in rest], html_col).mapInArrow(extract, schema)
