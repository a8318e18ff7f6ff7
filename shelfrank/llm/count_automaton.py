"""A weighted acyclic automaton: word sequences of one length and how often each occurs.

Sequences that begin alike share their states, so a sorted list of them needs
little more than one arc a sequence.  Words are named by unsigned 64-bit
numbers.  Arcs of a level are ordered by the state they leave and then by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class CountAutomaton(NamedTuple):
    words: list[np.ndarray]
    origins: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def build(cls, sequences: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """Compile rows of words; weights of equal rows are added."""
        order = np.lexsort(sequences.T[::-1])
        sequences, weights = sequences[order], weights[order]
        new = np.zeros(len(order), bool)
        new[:1] = True
        words, origins = [], []
        state = np.zeros(len(order), np.int32)
        for column in sequences.T:
            new[1:] |= column[1:] != column[:-1]
            words.append(column[new])
            origins.append(state[new])
            state = (np.cumsum(new) - 1).astype(np.int32)
        return cls(words, origins, np.add.reduceat(weights, np.flatnonzero(new)) if len(order) else weights)

    def sequences(self) -> np.ndarray:
        """All sequences in order, one row each."""
        columns, at = [], np.arange(len(self.weights))
        for words, origins in zip(self.words[::-1], self.origins[::-1], strict=True):
            columns.append(words[at])
            at = origins[at]
        return np.stack(columns[::-1], axis=1)

    def look_up(self, sequences: np.ndarray) -> np.ndarray:
        """The weight of each row of ``sequences``; 0 for those it doesn't hold."""
        state = np.zeros(len(sequences), np.int64)
        found = np.ones(len(sequences), bool)
        for column, words, origins in zip(sequences.T, self.words, self.origins, strict=True):
            low, high = np.searchsorted(origins, state), np.searchsorted(origins, state, "right")
            last = high
            while (low < high).any():  # all rows search their own state's arcs at once
                middle = (low + high) // 2
                less = (low < high) & (words[np.minimum(middle, len(words) - 1)] < column)
                low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
            state = np.minimum(low, len(words) - 1)
            found &= (low < last) & (words[state] == column)
        return np.where(found, self.weights[state], 0) if len(self.weights) else np.zeros(len(sequences), np.int64)


def union(automata: list[CountAutomaton]) -> CountAutomaton:
    """One automaton with the added weights of several."""
    return CountAutomaton.build(np.concatenate([a.sequences() for a in automata]), np.concatenate([a.weights for a in automata]))
