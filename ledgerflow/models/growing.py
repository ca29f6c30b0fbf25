"""Boosted regression trees grown from histograms of binned features.

Samples are binned once and kept as compact blocks of arrays: two features share a 16-bit
number, beside the part of the label that the trees so far leave unexplained.  A level of a
tree takes one pass: tasks sum rows and errors per node and bin, the sums are shuffled by
feature and reduced to the best cut of every node, and only those cuts reach the Spark
driver.  So neither memory nor what the driver receives depends on the number of samples,
apart from the blocks themselves, which may spill to disk.

Passes over fewer samples than one task takes would be all scheduling.  There a single job
grows all trees of a fit, and the cores run several fits side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 5
BINS = 2**BITS
BLOCK_ROWS = 100_000
#: Samples that a task takes at the least, some 22 bytes each.  A pass over them takes about as long as scheduling it.
ROWS_A_TASK = 1_000_000
#: Samples of a task at which the cores take more than one task each.
MOST_ROWS_A_TASK = 10_000_000
#: Tasks that reduce the histograms of a pass.
REDUCERS = 4
#: Ordered values of a feature from which its cuts are chosen, and the accuracy of their ranks.
QUANTILES, ACCURACY = 1000, 10_000
#: Nodes that share a pass, which bounds the histograms that a task holds.
NODES_A_PASS = 256


@dataclass
class Block:
    """Some samples: binned features in pairs, unexplained labels, and whether they are only for scoring."""

    number: tuple[int, int]
    held: bool
    pairs: np.ndarray
    left: np.ndarray


@dataclass
class Tree:
    """Nodes as lists.  Rows whose bin is above the cut go to child + 1; a leaf is its own child."""

    feature: list[int]
    cut: list[int]
    child: list[int]
    rows: list[int]
    total: list[float]
    gain: list[float]

    @classmethod
    def root(cls) -> Tree:
        return cls([0], [BINS], [0], [0], [0.0], [0.0])

    def values(self) -> np.ndarray:
        return np.array(self.total) / np.maximum(self.rows, 1)

    def split(self, node: int, feature: int, cut: int, gain: float, sides: list[tuple[int, float]]) -> list[int]:
        first = len(self.child)
        self.feature[node], self.cut[node], self.child[node], self.gain[node] = feature, cut, first, gain
        for i, (rows, total) in enumerate(sides):
            for column, value in zip((self.feature, self.cut, self.child, self.rows, self.total, self.gain),
                                     (0, BINS, first + i, rows, total, 0.0)):
                column.append(value)
        return [first, first + 1]

    def leaves(self, block: Block) -> np.ndarray:
        """The node that each row reaches."""
        feature, cut, child = (np.array(c) for c in (self.feature, self.cut, self.child))
        n, levels, level = len(block.left), 0, {0}
        while level := {c + side for c in (self.child[i] for i in level if self.child[i] != i) for side in (0, 1)}:
            levels += 1
        bins, row, at = block.pairs.reshape(-1), np.arange(n), np.zeros(n, dtype=np.int64)
        start, shift = feature // 2 * n, np.where(feature % 2, 0, BITS).astype(np.uint16)
        for _ in range(levels):
            own = bins.take(start.take(at) + row) >> shift.take(at) & (BINS - 1)
            at = child.take(at) + (own > cut.take(at))
        return at


def cuts_of(ordered: list[float], n_bins: int = BINS) -> np.ndarray:
    """Up to n_bins - 1 cuts halfway between neighbouring values, with about as many rows between any two."""
    values, counts = np.unique(np.array(ordered, dtype=float), return_counts=True)
    between, below = (values[:-1] + values[1:]) / 2, np.cumsum(counts)[:-1]
    if len(between) < n_bins:
        return between
    wanted = np.arange(1, n_bins) * (len(ordered) / n_bins)
    return between[np.unique(np.abs(below[:, None] - wanted).argmin(axis=0))]


def paired_bins(features: list[pd.Series], cuts: list[np.ndarray]) -> np.ndarray:
    """The bins of some samples, two features to a number."""
    bins = [np.searchsorted(c, own.to_numpy()) for c, own in zip(cuts, features)]
    bins += [np.zeros(len(bins[0]), dtype=np.int64)] * (len(bins) % 2)
    return np.array([a * BINS + b for a, b in zip(bins[::2], bins[1::2])], dtype=np.uint16)


def packed(df: DataFrame, columns: list[str], label: str, cuts: list[np.ndarray], held: bool) -> DataFrame:
    """A row for each batch of samples: where it came from, and its arrays as bytes."""
    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for number, frame in enumerate(frames):
            pairs = paired_bins([frame[name] for name in columns], cuts)
            yield pd.DataFrame({"held": [held], "part": [part], "number": [number], "pairs": [pairs.tobytes()],
                                "left": [frame[label].to_numpy(dtype=float).tobytes()]})
    return df.select(*columns, F.col(label).cast("double")).mapInPandas(
        binned, "held boolean, part int, number int, pairs binary, left binary")


def unpacked(row) -> Block:
    left = np.frombuffer(row.left)
    return Block((0, 0), row.held, np.frombuffer(row.pairs, dtype=np.uint16).reshape(-1, len(left)), left)


def joined(part: int, blocks: Iterator[Block]) -> Iterator[Block]:
    """Larger blocks of the same kind, numbered."""
    waiting, made = {False: [], True: []}, 0

    def whole(few: list[Block]) -> Block:
        return Block((part, made), few[0].held, np.concatenate([b.pairs for b in few], axis=1),
                     np.concatenate([b.left for b in few]))
    for block in blocks:
        few = waiting[block.held]
        few.append(block)
        if sum(len(b.left) for b in few) >= BLOCK_ROWS:
            yield whole(few)
            made += 1
            few.clear()
    for few in filter(None, waiting.values()):
        yield whole(few)
        made += 1


@dataclass
class Samples:
    """Binned samples, kept until release(); cuts has the thresholds of every feature."""

    blocks: RDD
    cuts: list[np.ndarray]

    @classmethod
    def of(cls, train: DataFrame, val: DataFrame | None, columns: list[str], label: str,
           n_bins: int = BINS) -> Samples:
        shares = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
        found = train.agg(F.count(F.lit(1)), *[F.percentile_approx(c, shares, ACCURACY) for c in columns]).first()
        cuts = [cuts_of(ordered or [], n_bins) for ordered in found[1:]]
        batches = packed(train, columns, label, cuts, held=False)
        if val is not None:
            batches = batches.union(packed(val, columns, label, cuts, held=True))
        cores = train.sparkSession.sparkContext.defaultParallelism
        tasks = min(found[0] // ROWS_A_TASK + 1, cores * (found[0] // (cores * MOST_ROWS_A_TASK) + 1))
        # Sorted, so that a fit can be repeated exactly.
        blocks = batches.repartition(tasks).sortWithinPartitions("held", "part", "number").rdd.map(unpacked)
        return cls(blocks.mapPartitionsWithIndex(joined).persist(StorageLevel.MEMORY_AND_DISK_DESER), cuts)

    def release(self) -> None:
        self.blocks.unpersist()


def less(block: Block, trees: list[Tree], weights: list[float]) -> Block:
    """The block with what these trees predict taken off its labels."""
    left = block.left.copy()
    for tree, weight in zip(trees, weights):
        left -= (weight * tree.values()).take(tree.leaves(block))
    return Block(block.number, block.held, block.pairs, left)


def histograms(blocks: Iterator[Block], tree: Tree, nodes: list[int], n_features: int, share: float,
               seed: tuple[int, int]) -> np.ndarray:
    """Rows and unexplained labels by feature, node and bin."""
    slots = np.full(len(tree.child), -1)
    slots[nodes] = np.arange(len(nodes))
    size, sums = len(nodes) * BINS * BINS, np.zeros((n_features + n_features % 2, 2, len(nodes), BINS))
    for block in blocks:
        at, pairs, left = slots[tree.leaves(block)], block.pairs, block.left
        used = at >= 0
        if share < 1:
            used &= np.random.default_rng([*seed, *block.number]).random(len(left)) < share
        if not used.all():
            at, pairs, left = at[used], pairs[:, used], left[used]
        at = at * (BINS * BINS)
        for i, pair in enumerate(pairs):
            cell = at + pair
            for kind, weights in enumerate((None, left)):
                both = np.bincount(cell, weights, size).reshape(-1, BINS, BINS)
                sums[2 * i, kind] += both.sum(axis=2)
                sums[2 * i + 1, kind] += both.sum(axis=1)
    return sums[:n_features]


def best_cuts(sums: np.ndarray, min_rows: int) -> np.ndarray:
    """Per node the best cut of one feature: gain, cut, rows and total below it, rows and total of the node."""
    rows, total = sums.cumsum(axis=2)
    all_rows, all_total = rows[:, -1:], total[:, -1:]
    above = all_rows - rows
    score = lambda t, n: t * t / np.maximum(n, 1)
    gain = score(total, rows) + score(all_total - total, above) - score(all_total, all_rows)
    gain[(rows < max(min_rows, 1)) | (above < max(min_rows, 1))] = -math.inf
    cut, node = gain.argmax(axis=1), np.arange(len(gain))
    return np.stack([gain[node, cut], cut, rows[node, cut], total[node, cut], all_rows[:, 0], all_total[:, 0]], axis=1)


def squared_error(blocks: Iterator[Block]) -> tuple[int, float]:
    rows, error = 0, 0.0
    for block in blocks:
        rows, error = rows + len(block.left), error + float(np.square(block.left).sum())
    return rows, error


def rmse(errors: list[tuple[int, float]]) -> float:
    """From rows and squared errors; infinite without rows."""
    rows = sum(n for n, _ in errors)
    return math.sqrt(math.fsum(e for _, e in errors) / rows) if rows else math.inf


@dataclass(frozen=True)
class Plan:
    """How trees grow, after the parameters of an MLlib estimator.

    As in MLlib, the first tree is taken whole.  Later ones are fitted to what is left and
    count by the learning rate, which is twice MLlib's step.
    """

    depth: int
    min_rows: int
    rate: float
    share: float
    seed: int
    n_features: int
    n_tried: int

    @classmethod
    def of(cls, estimator: GBTRegressor, n_features: int) -> Plan:
        subset = estimator.getFeatureSubsetStrategy()
        return cls(estimator.getMaxDepth(), estimator.getMinInstancesPerNode(), 2 * estimator.getStepSize(),
                   estimator.getSubsamplingRate(), estimator.getSeed(), n_features,
                   n_features if subset == "all" else math.ceil(float(subset) * n_features))

    def weight(self, number: int) -> float:
        return self.rate if number else 1.0

    def sums(self, blocks: Iterator[Block], tree: Tree, nodes: list[int], number: int) -> np.ndarray:
        return histograms((b for b in blocks if not b.held), tree, nodes, self.n_features, self.share,
                          (self.seed, number))

    def tree(self, number: int, best: Callable[[Tree, list[int]], np.ndarray]) -> Tree:
        """The tree of this number, where best gives the best cut by node and feature."""
        tree, open_nodes = Tree.root(), [0]
        chance = np.random.default_rng([self.seed, number])
        for level in range(self.depth):
            children = []
            for start in range(0, len(open_nodes), NODES_A_PASS):
                nodes = open_nodes[start:start + NODES_A_PASS]
                for node, cuts in zip(nodes, best(tree, nodes)):
                    if level == 0:
                        tree.rows[0], tree.total[0] = int(cuts[0, 4]), float(cuts[0, 5])
                    tried = np.sort(chance.permutation(len(cuts))[:self.n_tried])
                    feature = int(tried[cuts[tried, 0].argmax()])
                    gain, cut, rows, total, all_rows, all_total = cuts[feature].tolist()
                    if gain > 1e-12 * all_total * all_total / max(all_rows, 1):
                        sides = [(int(rows), total), (int(all_rows - rows), all_total - total)]
                        children += tree.split(node, feature, int(cut), gain / all_rows, sides)
            open_nodes = [c for c in children if tree.rows[c] >= 2 * self.min_rows and tree.rows[c] > 1]
            if not open_nodes:
                break
        return tree

    def trees(self, blocks: list[Block], rounds: int, ended: Callable[[list[float]], bool] | None) -> tuple:
        """All trees from the blocks of one task, and the error on the rows held out after each if ended asks for it."""
        trees, curve = [], []

        def best(tree: Tree, nodes: list[int]) -> np.ndarray:
            return np.stack([best_cuts(s, self.min_rows) for s in self.sums(blocks, tree, nodes, len(trees))], axis=1)
        while len(trees) < rounds and not (curve and ended(curve)):
            tree = self.tree(len(trees), best)
            blocks = [less(b, [tree], [self.weight(len(trees))]) for b in blocks]
            trees.append(tree)
            if ended:
                curve.append(rmse([squared_error(b for b in blocks if b.held)]))
        return trees, curve


class Growth:
    """A boosted model in the making, with the parameters of an MLlib estimator.

    After every `leg` rounds the labels are explained anew from the first blocks, so that
    lineage stays short.
    """

    def __init__(self, samples: Samples, estimator: GBTRegressor, leg: int = 32):
        self.samples, self.plan, self.leg = samples, Plan.of(estimator, len(samples.cuts)), leg
        self.trees, self.now, self.before = [], samples.blocks, None

    @property
    def weights(self) -> list[float]:
        return [self.plan.weight(number) for number in range(len(self.trees))]

    def grow_all(self, rounds: int, ended: Callable[[list[float]], bool] | None = None) -> list[float]:
        """So many trees, or fewer once ended(curve) holds; returns the curve, the error held out after each."""
        plan, curve = self.plan, []
        if self.samples.blocks.getNumPartitions() == 1:
            self.trees, curve = self.samples.blocks.mapPartitions(
                lambda blocks: [plan.trees(list(blocks), rounds, ended)]).first()
            return curve
        while len(self.trees) < rounds and not (curve and ended(curve)):
            self.grow()
            if ended:
                curve.append(self.val_rmse())
        return curve

    def grow(self) -> None:
        """One more tree."""
        number = len(self.trees)
        self.trees.append(self.plan.tree(number, lambda tree, nodes: self._cuts(tree, nodes, number)))
        self._explain()

    def _cuts(self, tree: Tree, nodes: list[int], number: int) -> np.ndarray:
        """The best cut by node and feature."""
        plan = self.plan

        def summed(part: int, blocks: Iterator[Block]) -> Iterator:
            return ((feature, (part, own)) for feature, own in enumerate(plan.sums(blocks, tree, nodes, number)))

        def best(parts) -> np.ndarray:
            # Added in a fixed order, so that a fit can be repeated exactly.
            return best_cuts(sum(s for _, s in sorted(parts, key=lambda p: p[0])), plan.min_rows)
        sums = self.now.mapPartitionsWithIndex(summed)
        grouped = sums.groupByKey(REDUCERS) if sums.getNumPartitions() > 1 else sums.mapValues(
            lambda one: [one])
        found = dict(grouped.mapValues(best).collect())
        if self.before:
            self.before.unpersist()
            self.before = None
        return np.stack([found[feature] for feature in range(plan.n_features)], axis=1)

    def _explain(self) -> None:
        """Take the newest tree off the labels; the next pass computes and keeps them."""
        self.before = None if self.now is self.samples.blocks else self.now
        base, since = (self.samples.blocks, 0) if len(self.trees) % self.leg == 0 else (self.now, len(self.trees) - 1)
        trees, weights = self.trees[since:], self.weights[since:]
        self.now = base.map(lambda block: less(block, trees, weights)).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def val_rmse(self) -> float:
        """The error on the rows held out; infinite if there are none."""
        return rmse(self.now.mapPartitions(lambda blocks: [squared_error(b for b in blocks if b.held)]).collect())

    def release(self) -> None:
        for blocks in (self.before, self.now):
            if blocks and blocks is not self.samples.blocks:
                blocks.unpersist()
