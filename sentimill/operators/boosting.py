"""Gradient boosting on sparse counts.

A message fills a dozen of a vector's thousands of buckets. Each task keeps only those
counts; what the empty buckets hold follows from the totals of a tree's node.

A tree grows in two steps. While a node has more rows than one task should hold, every
task sums its rows' targets per count, and the sums meet in a shuffle, where the node's
best split is found. Of a split's two sides only the smaller is summed: the other has what
is left of their parent's sums. The rows of smaller nodes move to tasks that each grow some
branches to their end. So a tree costs one pass per level of large nodes and one for all the rest,
and what tasks exchange follows from the rows, not from the number of nodes. Only splits
reach the driver.

Counts are divided at thresholds into cells. Every feature with more than one value has
a cell above each of its thresholds.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package: its functions are sent to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Non-zero counts that a task works on at once, and those whose branches one task grows.
BLOCK_COUNTS = 2_000_000
BRANCH_COUNTS = 2_500_000
# Rows that are worth a task of their own when branches are shared out.
BRANCH_ROWS = 20_000
# Sums per node and cell that are kept at once.
GROUP_SUMS = 4_000_000
# Targets are multiples of this, so their sums are exact and no order of addition changes a tree.
TARGET_UNIT = 2.0**-24
# Squared error that a split must take away; less is rounding.
LEAST_GAIN = 1e-8


@dataclass
class Cells:
    """Per cell its feature, the threshold below it and the first cell of the next feature."""

    feature: np.ndarray
    threshold: np.ndarray
    end: np.ndarray

    def of(self, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The cell of each value, or -1 for values below their feature's first threshold."""
        # Complex numbers are ordered by their real part, then by the other.
        cell = np.searchsorted(self.feature + 1j * self.threshold, feature + 1j * value) - 1
        return np.where((cell >= 0) & (np.append(self.feature, -1)[cell] == feature), cell, -1)


@dataclass
class Tree:
    """Nodes in the order of their making; a split's right child follows its left one, and a leaf leads to itself."""

    sums: list = field(default_factory=list)  # rows, sum of targets, sum of their squares
    level: list = field(default_factory=list)
    gain: list = field(default_factory=list)
    left: list = field(default_factory=list)
    cut: list = field(default_factory=list)  # first cell that goes right
    end: list = field(default_factory=list)

    def add(self, sums: np.ndarray, level: int) -> int:
        """A new leaf."""
        node = len(self.left)
        for column, value in zip((self.sums, self.level, self.gain, self.left, self.cut, self.end), (sums, level, -1.0, node, 0, 0)):
            column.append(value)
        return node

    def split(self, nodes: Sequence[int], found: Iterable[tuple], end: np.ndarray, max_depth: int) -> list[int]:
        """Divide ``nodes`` by what ``_best_splits`` found. Returns the new leaves that may be divided again."""
        children = []
        for node, (gain, cut, whole, right) in zip(nodes, found, strict=True):
            self.sums[node] = whole
            if gain > LEAST_GAIN and self.level[node] < max_depth:
                self.gain[node], self.cut[node], self.end[node] = gain / whole[0], cut, int(end[cut])
                self.left[node] = self.add(whole - right, self.level[node] + 1)
                children += [self.left[node], self.add(right, self.level[node] + 1)]
        return [n for n in children if self.level[n] < max_depth and _is_mixed(self.sums[n])]

    def graft(self, nodes: Sequence[int], branches: Tree) -> None:
        """Let ``branches``, whose first nodes are their roots, grow from the leaves ``nodes``."""
        places = [*nodes, *(self.add(branches.sums[n], branches.level[n]) for n in range(len(nodes), len(branches.left)))]
        for node, place in enumerate(places):
            self.sums[place], self.gain[place] = branches.sums[node], branches.gain[node]
            self.left[place], self.cut[place], self.end[place] = places[branches.left[node]], branches.cut[node], branches.end[node]

    def predictions(self) -> np.ndarray:
        """The mean target of each node."""
        return np.array([total / rows for rows, total, _ in self.sums])


def counts_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all non-zero entries of the first column's vectors."""
    kind, _, indices, values = batch.column(0).flatten()
    length = pc.list_value_length(values).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(length)), length)
    feature = np.arange(len(row)) - (np.cumsum(length) - length)[row]
    # Type 0 is a sparse vector.
    feature[(kind.to_numpy(zero_copy_only=False) == 0)[row]] = indices.flatten().to_numpy(zero_copy_only=False)
    value = values.flatten().to_numpy(zero_copy_only=False)
    filled = value != 0
    return row[filled], feature[filled], value[filled]


def _value_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, feature, value = counts_of(batch)
        found, rows = np.unique(feature + 1j * value, return_counts=True)
        yield pa.RecordBatch.from_arrays([found.real.astype("int32"), found.imag.copy(), rows], ["feature", "value", "rows"])


def thresholds(values: np.ndarray, rows: np.ndarray, bins: int) -> list[float]:
    """Borders between neighbouring values: all, or if that makes more than ``bins`` parts, those that share the rows evenly."""
    borders = (values[1:] + values[:-1]) / 2
    if len(borders) < bins:
        return list(borders)
    reached, share = np.cumsum(rows), rows.sum() / bins
    found: list[float] = []
    for before, after, border in zip(reached, reached[1:], borders):
        target = share * (len(found) + 1)
        if abs(before - target) < abs(after - target):
            found.append(border)
    return found


def find_cells(data: DataFrame, n_rows: int, max_bins: int) -> tuple[Cells, int]:
    """The cells of ``data``, whose first column has vectors of counts, and how many counts are not zero."""
    counted = data.mapInArrow(_value_counts, "feature int, value double, rows bigint")
    counted = counted.groupBy("feature", "value").agg(F.sum("rows").alias("rows")).orderBy("feature", "value").toPandas()
    feature, border = [], []
    for number, own in counted.groupby("feature"):
        values, rows = own["value"].to_numpy(), own["rows"].to_numpy()
        if rows.sum() < n_rows:
            at = np.searchsorted(values, 0.0)
            values, rows = np.insert(values, at, 0.0), np.insert(rows, at, n_rows - rows.sum())
        found = thresholds(values, rows, min(max_bins, n_rows))
        border += found
        feature += [number] * len(found)
    features = np.array(feature, dtype="int64")
    return Cells(features, np.array(border, dtype="float64"), np.searchsorted(features, features, "right")), int(counted["rows"].sum())


def _blocks(batches: Iterable[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """Each row's number of entries, their cells, and each row's label as 1 or -1, packed."""
    kinds = ("int32", np.min_scalar_type(len(cells.end)), "float64")

    def packed() -> pa.RecordBatch:
        columns = (np.concatenate(x).astype(kind).tobytes() for x, kind in zip(zip(*parts), kinds))
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["length", "cell", "sign"])

    parts, n_counts = [], 0
    for batch in batches:
        row, feature, value = counts_of(batch)
        cell = cells.of(feature, value)
        length = np.bincount(row[cell >= 0], minlength=batch.num_rows)
        parts.append((length, cell[cell >= 0], 2 * batch.column(1).to_numpy(zero_copy_only=False) - 1))
        n_counts += batch.num_rows + len(cell)
        if n_counts >= BLOCK_COUNTS:
            yield packed()
            parts, n_counts = [], 0
    if n_counts:
        yield packed()


def _unpacked(block, n_cells: int) -> tuple:
    length, sign = np.frombuffer(block["length"], "int32"), np.frombuffer(block["sign"])
    return length, np.frombuffer(block["cell"], np.min_scalar_type(n_cells)), sign, np.zeros(len(sign)), sign


def _path(tree: Tree, n_cells: int) -> tuple:
    """What rows need to find their way: the splits, the cells that these ask for, and the number of levels."""
    left, cut, end = (np.array(x, dtype="int32") for x in (tree.left, tree.cut, tree.end))
    asked = np.zeros(n_cells, dtype=bool)
    for first, after in zip(tree.cut, tree.end):
        asked[first:after] = True
    return left, cut, end, asked, max(tree.level)


def _one_level_down(at: np.ndarray, row: np.ndarray, cell: np.ndarray, left: np.ndarray, cut: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The nodes that rows come to from the nodes ``at``; ``row`` and ``cell`` are their entries."""
    here = at[row]
    higher = row[(cut[here] <= cell) & (cell < end[here])]
    at = left[at]
    at[higher] += 1
    return at


def _reached(path: tuple, length: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """The node that each row has come to."""
    left, cut, end, asked, depth = path
    told = asked[cell]
    row, cell = np.repeat(np.arange(len(length), dtype="int32"), length)[told], cell[told]
    at = np.zeros(len(length), dtype="int32")
    for _ in range(depth):
        at = _one_level_down(at, row, cell, left, cut, end)
    return at


def _moments(at: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """Number, sum and sum of squares of the targets at each of ``size`` places."""
    return np.stack([np.bincount(at, weights, size) for weights in (None, target, target * target)]).astype("float64")


def _entries_of(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Where the entries of ``rows`` are."""
    own, start = length[rows], np.cumsum(length) - length
    return np.arange(own.sum()) + np.repeat(start[rows] - np.cumsum(own) + own, own)


def _sum_targets(blocks: Iterable[tuple], path: tuple, summed: Sequence[tuple[int, Sequence[tuple[int, int]]]]) -> Iterator[tuple[int, np.ndarray]]:
    """The targets of some nodes by cell and, at the end, those of all their rows.

    ``summed`` has these nodes, each with the nodes that its sums go to and their sign there.
    """
    n_cells, size = len(path[3]), len(summed)
    place = np.full(len(path[0]), -1)
    place[[node for node, _ in summed]] = np.arange(size)
    sums, whole = np.zeros((3, size * n_cells)), np.zeros((3, size))
    for length, cell, _, _, target in blocks:
        own = place[_reached(path, length, cell)]
        if own.min(initial=0) < 0:
            rows = np.flatnonzero(own >= 0)
            cell = cell[_entries_of(rows, length)]
            own, length, target = own[rows], length[rows], target[rows]
        whole += _moments(own, target, size)
        sums += _moments(np.repeat(own * n_cells, length) + cell, np.repeat(target, length), size * n_cells)
    found = np.concatenate([sums.reshape(3, size, n_cells), whole[:, :, None]], axis=2).swapaxes(0, 1)
    for own, (_, receivers) in zip(found, summed):
        for node, sign in receivers:
            yield node, sign * own


def _best_splits(sums: np.ndarray, whole: np.ndarray, end: np.ndarray) -> list[tuple]:
    """Per node: the gain of its best split, its cut, and the sums of all rows and of those that go right.

    ``sums`` are by node and cell. Only cells with rows are looked at: the cells between
    two of them divide the rows as the next one does, and the lowest such cell is taken.
    """
    node, cell = np.nonzero(sums[0])
    sums = sums[:, node, cell]
    feature = node * len(end) + end[cell]
    opens = np.ones(len(feature), dtype=bool)
    opens[1:] = feature[1:] != feature[:-1]
    last = np.flatnonzero(np.roll(opens, -1))[np.cumsum(opens) - 1]
    running = np.cumsum(sums, axis=1)
    right = running[:, last] - running + sums
    left = whole[:, node] - right
    with np.errstate(divide="ignore", invalid="ignore"):
        error = [x[1] ** 2 / x[0] for x in (left, right, whole[:, node])]
    gain = np.where(left[0] > 0, error[0] + error[1] - error[2], 0.0)
    found = []
    bounds = np.searchsorted(node, np.arange(whole.shape[1] + 1))
    for number, (first, after) in enumerate(zip(bounds, bounds[1:])):
        if first == after:
            found.append((0.0, 0, whole[:, number], whole[:, number]))
            continue
        best = first + gain[first:after].argmax()
        cut = np.searchsorted(end, end[cell[best]]) if opens[best] else cell[best - 1] + 1
        found.append((gain[best], int(cut), whole[:, number], right[:, best]))
    return found


def _best_split(sums: np.ndarray, end: np.ndarray) -> tuple:
    return _best_splits(sums[:, None, :-1], sums[:, -1:], end)[0]


def _deal_rows(block: tuple, path: tuple, task: np.ndarray, branch: np.ndarray) -> Iterator[tuple[int, tuple]]:
    """Per task the branches, entries and targets of the rows that it is to grow."""
    length, cell, _, _, target = block
    at = _reached(path, length, cell)
    order = np.argsort(task[at], kind="stable")
    bounds = np.searchsorted(task[at[order]], np.arange(task.max() + 2))
    for number, (first, after) in enumerate(zip(bounds, bounds[1:])):
        rows = order[first:after]
        if len(rows):
            yield number, (branch[at[rows]], length[rows], cell[_entries_of(rows, length)], target[rows])


def _grow_branches(dealt: tuple[int, Iterable[tuple]], levels: Sequence[Sequence[int]], end: np.ndarray, max_depth: int) -> tuple[int, Tree]:
    """The branches of one task, grown to their end; ``levels`` are those of their roots."""
    number, pieces = dealt
    at, length, cell, target = (np.concatenate(x) for x in zip(*pieces))
    row = np.repeat(np.arange(len(length), dtype="int32"), length)
    tree = Tree()
    open_nodes = [tree.add(np.zeros(3), level) for level in levels[number]]
    per_group = max(1, GROUP_SUMS // max(1, len(end)))
    while open_nodes:
        place = np.full(len(tree.left), -1)
        place[open_nodes] = np.arange(len(open_nodes))
        own = place[at]
        whole = _moments(own[own >= 0], target[own >= 0], len(open_nodes))
        # Rows that have come to a leaf take no further part.
        told = (own >= 0)[row]
        row, cell = row[told], cell[told]
        node, aim, found = own[row], target[row], []
        for first in range(0, len(open_nodes), per_group):
            size = min(per_group, len(open_nodes) - first)
            mine = slice(None) if size == len(open_nodes) else (node >= first) & (node < first + size)
            sums = _moments((node[mine] - first) * len(end) + cell[mine], aim[mine], size * len(end))
            found += _best_splits(sums.reshape(3, size, len(end)), whole[:, first : first + size], end)
        open_nodes = tree.split(open_nodes, found, end, max_depth)
        at = _one_level_down(at, row, cell, *(np.array(x, dtype="int32") for x in (tree.left, tree.cut, tree.end)))
    return number, tree


def _after_tree(block: tuple, path: tuple, step: np.ndarray) -> tuple:
    """The block with its margins moved by a new tree, and the targets of the next: the log loss's negative gradient."""
    length, cell, sign, margin, _ = block
    margin = margin + step[_reached(path, length, cell)]
    target = 4 * sign / (1 + np.exp(2 * sign * margin))
    return length, cell, sign, margin, np.round(target / TARGET_UNIT) * TARGET_UNIT


def _is_mixed(sums: np.ndarray) -> bool:
    rows, total, squares = sums
    return squares - total * total / rows > LEAST_GAIN


def share_out(sizes: Sequence[float], n_shares: int) -> list[list[int]]:
    """Places in ``sizes``, dealt into shares of similar sums; the largest go first, each to the smallest share."""
    shares: list[list[int]] = [[] for _ in range(n_shares)]
    filled = [(0.0, number) for number in range(n_shares)]
    for place in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        total, number = filled[0]
        shares[number].append(place)
        heapq.heapreplace(filled, (total + sizes[place], number))
    return shares


def _to_sum(tree: Tree, large: Sequence[int]) -> tuple[list[tuple], dict[int, int]]:
    """What ``_sum_targets`` has to sum for the nodes ``large``, and per parent the child that takes over its sums."""
    parents = {left + side: node for node, left in enumerate(tree.left) if left != node for side in (0, 1)}
    summed, heirs = [], {}
    for left in dict.fromkeys(tree.left[parents[n]] for n in large):
        less, more = sorted((left, left + 1), key=lambda n: tree.sums[n][0])
        receivers = [(less, 1)] if less in large else []
        if more in large:
            receivers.append((more, -1))
            heirs[parents[more]] = more
        summed.append((less, receivers))
    return summed, heirs


def _split_large(blocks: RDD, tree: Tree, end: np.ndarray, branch_rows: int, max_depth: int) -> list[int]:
    """Divide the nodes of more than ``branch_rows`` rows, level by level. Returns the open nodes that are left."""
    small: list[int] = []
    open_nodes = [0]
    per_pass = max(1, GROUP_SUMS // max(1, len(end)))
    kept: list[RDD] = []
    try:
        while open_nodes:
            small += [n for n in open_nodes if tree.sums[n][0] <= branch_rows]
            large = [n for n in open_nodes if tree.sums[n][0] > branch_rows]
            if not large:
                break
            summed, heirs = _to_sum(tree, large) if kept else ([(0, [(0, 1)])], {})
            path = _path(tree, len(end))
            parts = [blocks.mapPartitions(partial(_sum_targets, path=path, summed=summed[i : i + per_pass])) for i in range(0, len(summed), per_pass)]
            if heirs:
                parts.append(kept[-1].flatMap(partial(_inherited, heirs=heirs)))
            sums = blocks.context.union(parts) if len(parts) > 1 else parts[0]
            sums = sums.reduceByKey(np.add, min(len(large), blocks.getNumPartitions())).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(sums)
            splits = dict(sums.mapValues(partial(_best_split, end=end)).collect())
            if len(kept) > 1:
                kept.pop(0).unpersist()
            open_nodes = tree.split(large, [splits[n] for n in large], end, max_depth)
    finally:
        for rdd in kept:
            rdd.unpersist()
    return small


def _inherited(known: tuple[int, np.ndarray], heirs: dict[int, int]) -> list[tuple[int, np.ndarray]]:
    """A parent's sums, given to its heir if it has one."""
    node, sums = known
    return [(heirs[node], sums)] if node in heirs else []


def grow_tree(blocks: RDD, end: np.ndarray, n_rows: int, branch_rows: int, max_depth: int) -> Tree:
    """A regression tree for the blocks' targets, each node split where that lowers the squared error most.

    Nodes of up to ``branch_rows`` rows are grown to their end by one task.
    """
    tree = Tree()
    tree.add(np.array([n_rows, 0.0, 0.0]), 0)
    small = _split_large(blocks, tree, end, branch_rows, max_depth)
    if not small:
        return tree
    sizes = [tree.sums[n][0] for n in small]
    least, most = (math.ceil(sum(sizes) / rows) for rows in (branch_rows, min(branch_rows, BRANCH_ROWS)))
    shares = share_out(sizes, min(len(small), max(least, min(most, blocks.getNumPartitions()))))
    roots = [[small[i] for i in share] for share in shares]
    task, branch = np.full(len(tree.left), -1), np.zeros(len(tree.left), dtype="int32")
    for number, nodes in enumerate(roots):
        task[nodes], branch[nodes] = number, np.arange(len(nodes))
    dealt = blocks.flatMap(partial(_deal_rows, path=_path(tree, len(end)), task=task, branch=branch)).groupByKey(len(roots))
    levels = [[tree.level[n] for n in nodes] for nodes in roots]
    grown = dict(dealt.map(partial(_grow_branches, levels=levels, end=end, max_depth=max_depth)).collect())
    for number, nodes in enumerate(roots):
        tree.graft(nodes, grown[number])
    return tree


def boost(data: DataFrame, n_rows: int, iterations: int, max_depth: int, learning_rate: float, max_bins: int) -> tuple[list[Tree], Cells]:
    """Trees that together tell label 1 from 0, for the log loss ``2 ln(1 + exp(-2 y F))``.

    ``data`` has two columns, vectors of counts and labels. The first tree counts in full
    and every later one by ``learning_rate``.
    """
    cells, n_counts = find_cells(data, n_rows, max_bins)
    n_cells = len(cells.end)
    branch_rows = max(1, BRANCH_COUNTS * n_rows // (n_rows + n_counts))
    packed = data.mapInArrow(partial(_blocks, cells=cells), "length binary, cell binary, sign binary")
    blocks = packed.rdd.map(partial(_unpacked, n_cells=n_cells)).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    kept = [blocks]
    try:
        for number in range(iterations):
            trees.append(grow_tree(blocks, cells.end, n_rows, branch_rows, max_depth))
            # The first pass of this tree has read the margins before it for the last time.
            while len(kept) > 1:
                kept.pop(0).unpersist()
            step = trees[-1].predictions() * (learning_rate if number else 1.0)
            blocks = blocks.map(partial(_after_tree, path=_path(trees[-1], n_cells), step=step)).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(blocks)
    finally:
        for rdd in kept:
            rdd.unpersist()
    return trees, cells
