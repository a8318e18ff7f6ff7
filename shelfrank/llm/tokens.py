"""Hash the words of many texts at once.

The texts of an Arrow column lie in one byte buffer, so numpy finds and
hashes all their words without making a Python string of any.  A word is a
run of bytes between separators; the default separators are the ASCII white
space characters, which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_SQL = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Hashes of all words; ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(k: int) -> np.uint64:
    """The k-th of a fixed sequence of odd 64-bit multipliers."""
    return mix(np.array([k + 1], np.uint64) * _STEP)[0] | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins and ends; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return everything[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each piece holds about ``most_bytes`` of text.

    This bounds the memory of the numpy steps; a longer text makes a piece alone.
    """
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE) -> Words:
    """Hash every word of the texts that ``bounds`` cuts out of ``data``."""
    n = len(data)
    is_gap = np.zeros(256, bool)
    is_gap[list(separators)] = True
    gap = is_gap[data]
    begins = ~gap
    if n:
        after_gap = np.concatenate([[True], gap[:-1]])
        after_gap[bounds[:-1][bounds[:-1] < n]] = True
        begins &= after_gap
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts)
    lengths = np.diff(np.append(starts, n))
    place = np.arange(starts[0], n) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    codes = _BYTE_CODES[data[starts[0] :]] * powers[place]
    codes[gap[starts[0] :]] = 0
    return Words(mix(np.add.reduceat(codes, starts - starts[0])), first, starts)
