"""Boosted trees that learn the order of rows within groups, fitted by Spark.

Every group, here a customer's list, compares its wanted rows (label 1) with
its others.  With scores s, the loss of a group is the logarithm of the mean of
exp(s_other - s_wanted) over all such pairs.  The mean factors into one sum per
side, so every row gets its exact pairwise gradient without any pair being
formed.  The same trees can learn the label itself instead (log loss).

The rows lie in blocks of binned features, groups whole.  Gradients are computed
once per tree and kept with the blocks.  Each level of a tree costs one pass:
blocks add up gradients by node, feature and bin, Spark sums these histograms,
and the driver picks the splits.  A pass serves several
learning rates at once, each with its own trees.  Where one block holds all
training rows there is nothing to sum between blocks, and its task grows the
same trees by itself.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.workspace import Stages, checkpoint_root

BINS = 64
BLOCK_ROWS = 50_000
SHRINKAGE = 1.0
SETTLE_ROUNDS = 20
ORDER, LABEL = "order", "label"


class Tree(NamedTuple):
    """A full binary tree: rows with a bin above ``bins[node]`` go right; ``values`` are the leaves'."""

    features: np.ndarray
    bins: np.ndarray
    values: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The place of every row among the nodes below the deepest splits."""
        node = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        while len(node) and node[0] < len(self.features):
            node = 2 * node + 1 + (x[rows, self.features[node]] > self.bins[node])
        return node - len(self.features)


class Block(NamedTuple):
    """Rows of whole groups: bins, labels, where each group begins, and scores (learning rate x row).

    While trees grow, ``added`` has what the new ones add to the scores, and
    ``slopes`` gradient and curvature there (learning rate x 2 x row).
    """

    x: np.ndarray
    label: np.ndarray
    begins: np.ndarray
    scores: np.ndarray
    added: np.ndarray | float = 0.0
    slopes: np.ndarray | None = None


def _side(signed: np.ndarray, members: np.ndarray, begins: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member's share of its group's sum of exp(signed), and the logarithm of the members' mean."""
    top = np.maximum.reduceat(np.where(members, signed, -np.inf), begins)
    part = np.where(members, np.exp(signed - np.where(np.isfinite(top), top, 0)[group]), 0)
    total, n = np.add.reduceat(part, begins), np.add.reduceat(members.astype(float), begins)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nan_to_num(part / total[group]), top + np.log(total / n)


def slopes(objective: str, score: np.ndarray, label: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradient and curvature of every row, and the losses (by row, or by group with both kinds of rows)."""
    if objective == LABEL:
        p = 1 / (1 + np.exp(-score))
        return p - label, p * (1 - p), np.logaddexp(0, np.where(label, -score, score))
    group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(score))))
    wanted, loss_wanted = _side(-score, label, begins, group)
    others, loss_others = _side(score, ~label, begins, group)
    both = np.isfinite(loss_wanted) & np.isfinite(loss_others)
    gradient = np.where(both[group], others - wanted, 0)
    return gradient, np.abs(gradient), (loss_wanted + loss_others)[both]


def _values(block: Block, trees: list[list[Tree]]) -> np.ndarray:
    """What the trees add to the scores."""
    return np.stack([sum((tree.values[tree.leaves(block.x)] for tree in own), np.zeros(len(block.x))) for own in trees])


def _settled(block: Block, trees: list[list[Tree]]) -> Block:
    """The block with the trees' values added to its scores."""
    return block._replace(scores=block.scores + _values(block, trees))


def _sloped(block: Block, objective: str, trees: list[list[Tree]]) -> Block:
    """The block with the values of further new trees, and the slopes after them."""
    added = block.added + _values(block, trees)
    found = [slopes(objective, score, block.label, block.begins)[:2] for score in block.scores + added]
    return block._replace(added=added, slopes=np.stack(found))


def _histograms(block: Block, growing: list[Tree]) -> np.ndarray:
    """Sums of gradient and curvature by learning rate, node, feature and bin."""
    nodes, n_features = len(growing[0].features) + 1, block.x.shape[1]
    sums = np.zeros((len(growing), nodes, n_features, BINS, 2))
    for k, tree in enumerate(growing):
        first_bin = tree.leaves(block.x) * BINS
        for feature in range(n_features):
            cell = first_bin + block.x[:, feature]
            for j, weight in enumerate(block.slopes[k]):
                sums[k, :, feature, :, j] = np.bincount(cell, weight, nodes * BINS).reshape(nodes, BINS)
    return sums


def _losses(block: Block, objective: str, trees: list[list[Tree]]) -> np.ndarray:
    """Sum and number of the block's losses by learning rate, after each of the trees."""
    found = np.zeros((len(trees), len(trees[0]), 2))
    for k, own in enumerate(trees):
        score = block.scores[k]
        for at, tree in enumerate(own):
            score = score + tree.values[tree.leaves(block.x)]
            loss = slopes(objective, score, block.label, block.begins)[2]
            found[k, at] = loss.sum(), len(loss)
    return found


def _deeper(tree: Tree, sums: np.ndarray, rate: float, gains: np.ndarray) -> Tree:
    """Split every node of the lowest level where that gains most, and set the new leaves' values."""

    def worth(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / (part[..., 1] + SHRINKAGE)

    left = sums.cumsum(axis=2)
    total = left[:, :, -1:]
    gain = (worth(left) + worth(total - left) - worth(total)).reshape(len(sums), -1)
    best = gain.argmax(axis=1)
    node = np.arange(len(sums))
    feature, at = np.divmod(best, BINS)
    np.add.at(gains, feature, gain[node, best])
    halves = np.stack([left[node, feature, at], total[node, feature, 0] - left[node, feature, at]], axis=1).reshape(-1, 2)
    return Tree(np.append(tree.features, feature), np.append(tree.bins, at), -rate * halves[:, 0] / (halves[:, 1] + SHRINKAGE))


def grow_trees[Rows](
    rows: Rows,
    begin: Callable[[Rows, list[list[Tree]]], Rows],
    add_up: Callable[[Rows, list[Tree]], np.ndarray],
    rates: Sequence[float],
    rounds: int,
    depth: int,
    n_features: int,
) -> tuple[list[list[Tree]], np.ndarray]:
    """``rounds`` more trees for every learning rate, and their gains (rate, round, feature).

    ``begin`` gives the rows with their slopes after the last trees, before new
    ones are grown; ``add_up`` gives the histograms for those being grown.
    """
    trees: list[list[Tree]] = [[] for _ in rates]
    gains = np.zeros((len(rates), rounds, n_features))
    for at in range(rounds):
        rows = begin(rows, [own[-1:] for own in trees])
        growing = [Tree(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1)) for _ in rates]
        for _ in range(depth):
            sums = add_up(rows, growing)
            growing = [_deeper(tree, sums[k], rates[k], gains[k, at]) for k, tree in enumerate(growing)]
        trees = [[*own, tree] for own, tree in zip(trees, growing, strict=True)]
    return trees, gains


class Fit(NamedTuple):
    """Trees of one learning rate, the held-out loss after each, and each one's gain by feature."""

    trees: list[Tree]
    losses: list[float]
    gains: list[np.ndarray]


def best_round(self, patience: int) -> tuple[int, bool]:
        """The round (from 1) that early stopping keeps, and whether it stopped within the curve."""
        return best_round(self.losses, patience)


def best_round(curve: Sequence[float], patience: int) -> tuple[int, bool]:
    """The round (from 1) of the lowest loss before ``patience`` rounds in a row brought no gain."""
    best = 0
    for at, loss in enumerate(curve):
        if loss < curve[best]:
            best = at
        elif at - best >= patience:
            return best + 1, True
    return best + 1, False


def to_blocks(rows: DataFrame, edges: list[list[float]], n_rates: int) -> RDD:
    """Pack rows (group, label, x: array of doubles) into blocks, every group within one, and write them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            table = pa.Table.from_batches(held)
            group = table["group"].to_numpy()
            begins = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
            block = Block(binned(table["x"].combine_chunks(), edges), table["label"].to_numpy() == 1, begins, np.zeros((n_rates, len(group))))
            if len(group):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

    spark = rows.sparkSession
    packed = rows.repartition(rows.count() // BLOCK_ROWS + 1, "group").sortWithinPartitions("group").mapInArrow(pack, "block binary")
    return Stages(spark, checkpoint_root(spark)).table("ranker_blocks", lambda: packed).rdd.map(lambda row: pickle.loads(row.block)).persist()


def binned(x: pa.ListArray, edges: list[list[float]]) -> np.ndarray:
    """Bin number of every value: 0 for null, else 1 more than the number of edges below it."""
    values = x.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, len(edges))
    columns = [np.where(np.isnan(column), 0, np.searchsorted(edge, column) + 1) for column, edge in zip(values.T, edges, strict=True)]
    return np.stack(columns, axis=1).astype(np.uint8)


def _grow_on_blocks(blocks: RDD, objective: str, rates: Sequence[float], rounds: int, depth: int, n_features: int) -> tuple[list[list[Tree]], np.ndarray]:
    """``grow_trees`` on distributed blocks; those of the present tree and of the one before stay stored."""
    stored: list[RDD] = []

    def begin(rows: RDD, last: list[list[Tree]]) -> RDD:
        if len(stored) > 1:
            stored.pop(0).unpersist()
        stored.append(rows.map(lambda block: _sloped(block, objective, last)).persist(StorageLevel.MEMORY_AND_DISK))
        return stored[-1]

    def add_up(rows: RDD, growing: list[Tree]) -> np.ndarray:
        return rows.map(lambda block: _histograms(block, growing)).treeReduce(np.add)

    grown = grow_trees(blocks, begin, add_up, rates, rounds, depth, n_features)
    for rows in stored:
        rows.unpersist()
    return grown


def fit_boosted(
    training: DataFrame, held_out: DataFrame, edges: list[list[float]], rates: Sequence[float], depth: int, max_rounds: int, patience: int | None, objective: str = ORDER
) -> list[Fit]:
    """Grow trees for every learning rate until no held-out loss improves any more.

    Both tables have columns group, label and x.  Losses are read every
    SETTLE_ROUNDS rounds, so a fit may hold rounds that early stopping doesn't
    look at.  Without ``patience``, all rounds are fitted.  A lost executor's
    blocks are read again from the written table; scores follow from the trees.
    """
    tables = [to_blocks(rows, edges, len(rates)) for rows in (training, held_out)]
    alone = tables[0].count() == 1
    fits = [Fit([], [], []) for _ in rates]
    while len(fits[0].trees) < max_rounds and not (patience and all(best_round(fit.losses, patience)[1] for fit in fits)):
        rounds = min(SETTLE_ROUNDS, max_rounds - len(fits[0].trees))
        if alone:
            trees, gains = tables[0].map(
                lambda block, n=rounds: grow_trees(block, lambda rows, last: _sloped(rows, objective, last), _histograms, rates, n, depth, len(edges))
            ).first()
        else:
            trees, gains = _grow_on_blocks(tables[0], objective, rates, rounds, depth, len(edges))
        losses = tables[1].map(lambda block, trees=trees: _losses(block, objective, trees)).fold(np.zeros((len(rates), rounds, 2)), np.add)
        for k, fit in enumerate(fits):
            fit.trees.extend(trees[k])
            fit.gains.extend(gains[k])
            fit.losses.extend((losses[k, :, 0] / np.maximum(losses[k, :, 1], 1)).tolist())
        settled = [blocks.map(lambda block, trees=trees: _settled(block, trees)).persist() for blocks in tables]
        for old, new in zip(tables, settled, strict=True):
            new.count()
            old.unpersist()
        tables = settled
    for blocks in tables:
        blocks.unpersist()
    return fits


def bin_edges(rows: DataFrame, columns: list[str]) -> list[list[float]]:
    """Up to BINS - 2 distinct quantiles of every column."""
    shares = [k / (BINS - 1) for k in range(1, BINS - 1)]
    found = rows.select(*[F.col(f"`{name}`").cast("double").alias(name) for name in columns]).approxQuantile(columns, shares, 0.002)
    return [sorted(set(edges)) for edges in found]
