"""Encode texts with public tokenizer files and give the bytes of every token.

The driver reads the files once; tasks get their content, so executors need
no copy of the files.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

# How byte-level vocabularies cut a text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """``encode`` gives the token ids of a space and a text; ``tokens[id]`` are a token's bytes."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]

    def lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.tokens])


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


def byte_level(content: bytes) -> Vocabulary:
    """A byte-level BPE vocabulary in JSON; names of special tokens inside a text are plain text."""
    described = json.loads(content)
    special = {token["content"] for token in described.get("added_tokens", ())}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in entry): k for entry, k in described["model"]["vocab"].items() if entry not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda text: encoding.encode_ordinary(f" {text}"), tokens)


def pieces(content: bytes) -> Vocabulary:
    """A SentencePiece model with byte fallback, which itself puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def token(k: int) -> bytes:
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            return bytes([int(piece[3:5], 16)])
        return b"" if model.is_control(k) or model.is_unknown(k) else piece.replace("▁", " ").encode()

    return Vocabulary(model.encode, [token(k) for k in range(model.get_piece_size())])
