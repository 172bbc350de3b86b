"""A distributed, reproducible isolation forest.

Fitting draws one bounded sample (at most trees x 256 rows, whatever the
input size) by the lowest hash of seed and transaction id, hands each tree
its 256 rows, and grows the trees in parallel with ``applyInPandas`` grouped
by tree.  Every random choice comes from a hash of (seed, tree, node,
purpose), so the same seed and data give identical trees on any cluster.

The forest is a small table of nodes (at most trees x 511 rows).  Scoring
broadcasts the nodes as arrays and finds the leaves of a whole Arrow batch of
rows at once with NumPy inside ``mapInPandas``; the rows themselves are never
shuffled.  A forest too large for one broadcast is applied in blocks of trees.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_COLUMNS
from txwatch.functions.forest_math import (
    PATH_UNITS,
    anomaly_score,
    average_path_length,
    max_depth,
    uniform,
)
from txwatch.sources.tables import cut_lineage

N_TREES = 300
SAMPLE_SIZE = 256
SEED = 42

NODE_SCHEMA = "tree_id int, node_id int, feature int, threshold double, n_samples int, path_length bigint"

# Most nodes that are broadcast at once: 300 full trees of depth 8 are
# 153,300 nodes, about 5 MB as arrays.
MAX_BROADCAST_NODES = 2_000_000
_ROWS_AT_ONCE = 1024
# Trees whose leaves are looked up together, and the largest tree and forest for
# that: their tables take some 100 MB at most.
_TREES_AT_ONCE = 32
_MOST_LEAVES = 256
_MOST_NODES = 200_000


def ship_to_executors() -> None:
    """Send this module and its arithmetic helpers with each task by value,
    so executors need not have the package installed."""
    for name in (__name__, "txwatch.functions.forest_math"):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def finite_or_zero(c: Column) -> Column:
    """The value as a double, with null, NaN and infinities replaced by 0.0."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)


def feature_matrix(features: DataFrame, cols=FEATURE_COLUMNS, id_col: str = "transaction_id",
                   label: str = "generated_scenario") -> DataFrame:
    """Model input: id, label and the features as finite doubles."""
    return features.select(id_col, label, *[finite_or_zero(F.col(c)).alias(c) for c in cols])


def _grow_tree(pdf: pd.DataFrame, cols, seed: int, depth_limit: int) -> pd.DataFrame:
    tree = int(pdf["tree_id"].iloc[0])
    pdf = pdf.sort_values("slot")
    x = pdf[list(cols)].to_numpy(dtype=float)
    out = []
    stack = [(0, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        sub = x[idx]
        size = len(idx)
        lo = sub.min(axis=0)
        hi = sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if size <= 1 or depth >= depth_limit or len(splittable) == 0:
            length = int(round((depth + average_path_length(size)) * PATH_UNITS))
            out.append((tree, node, None, None, size, length))
            continue
        f = int(splittable[int(uniform(seed, tree, node, "feature") * len(splittable))])
        threshold = float(lo[f] + uniform(seed, tree, node, "threshold") * (hi[f] - lo[f]))
        if threshold >= hi[f]:
            threshold = float(lo[f])
        go_left = sub[:, f] <= threshold
        out.append((tree, node, f, threshold, size, None))
        stack.append((2 * node + 2, idx[~go_left], depth + 1))
        stack.append((2 * node + 1, idx[go_left], depth + 1))
    frame = pd.DataFrame(out, columns=["tree_id", "node_id", "feature", "threshold", "n_samples", "path_length"])
    return frame.astype({"tree_id": "int32", "node_id": "int32", "feature": "Int32", "threshold": "float64",
                         "n_samples": "int32", "path_length": "Int64"})


def training_sample(matrix: DataFrame, n_trees: int = N_TREES, sample_size: int = SAMPLE_SIZE, seed: int = SEED,
                    id_col: str = "transaction_id", n_rows: int | None = None) -> tuple[DataFrame, int]:
    """Rows assigned to trees: ``tree_id``, ``slot`` and the features.

    Takes the m = min(n, trees x psi) rows with the lowest hash of seed and
    id (a bounded top-m), numbers them 0..m-1, and gives tree t positions
    (t x psi + j) mod m for j < psi, so each tree sees psi distinct rows.
    """
    n = n_rows if n_rows is not None else matrix.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on zero rows")
    psi = min(sample_size, n)
    m = min(n, n_trees * psi)
    keyed = matrix.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    picked = keyed.orderBy("_h", id_col).limit(m)
    numbered = picked.withColumn("_pos", (F.row_number().over(Window.orderBy("_h", id_col)) - 1).cast("long"))
    spark = matrix.sparkSession
    slots = spark.range(n_trees * psi).select(
        F.floor(F.col("id") / F.lit(psi)).cast("int").alias("tree_id"),
        (F.col("id") % psi).cast("int").alias("slot"),
        (F.col("id") % m).alias("_pos"),
    )
    return slots.join(numbered, "_pos").drop("_pos", "_h"), psi


def fit_isolation_forest(matrix: DataFrame, cols=FEATURE_COLUMNS, id_col: str = "transaction_id",
                         n_trees: int = N_TREES, sample_size: int = SAMPLE_SIZE, seed: int = SEED,
                         n_rows: int | None = None) -> DataFrame:
    """Grow the forest; one row per node in heap numbering (root 0, children
    2n+1 and 2n+2).  Labels are never read."""
    cols = list(cols)
    ship_to_executors()
    assigned, psi = training_sample(matrix.select(id_col, *cols), n_trees, sample_size, seed, id_col, n_rows)
    limit = max_depth(psi)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return _grow_tree(pdf, cols, seed, limit)

    return assigned.select("tree_id", "slot", *cols).groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


def _tree_blocks(nodes: DataFrame, most_nodes: int) -> tuple[list[tuple[int, int]], int, int]:
    """Ranges of tree ids with at most ``most_nodes`` nodes each (or one tree), the number of trees, and their sample size."""
    root = F.max(F.when(F.col("node_id") == 0, F.col("n_samples")))
    trees = nodes.groupBy("tree_id").agg(F.count(F.lit(1)).alias("size"), root.alias("samples")).orderBy("tree_id").collect()
    if not trees:
        raise ValueError("the forest has no nodes")
    blocks, held = [], most_nodes
    for tree in trees:
        held += tree["size"]
        if held > most_nodes:
            blocks.append([tree.tree_id, tree.tree_id])
            held = tree["size"]
        blocks[-1][1] = tree.tree_id
    return [tuple(b) for b in blocks], len(trees), max(tree.samples for tree in trees)


def _forest_arrays(nodes: DataFrame) -> dict:
    """The nodes as arrays in order of tree and node; children are places in the arrays, and leaves have none."""
    pdf = nodes.select("tree_id", "node_id", "feature", "threshold", "n_samples", "path_length").toPandas()
    pdf = pdf.sort_values(["tree_id", "node_id"])
    tree, node = pdf["tree_id"].to_numpy(np.int64), pdf["node_id"].to_numpy(np.int64)
    keys = (tree << 33) + node
    left = np.searchsorted(keys, (tree << 33) + 2 * node + 1)
    has_children = np.isin((tree << 33) + 2 * node + 1, keys) & np.isin((tree << 33) + 2 * node + 2, keys)
    inner = (pdf["feature"].notna() & pdf["threshold"].notna()).to_numpy() & has_children
    # A leaf without a stored path length gets depth + c(n_samples), its depth
    # being known from the heap number.
    depth = np.floor(np.log2(node + 1)).astype(np.int64)
    derived = [round((d + average_path_length(n)) * PATH_UNITS) for d, n in zip(depth.tolist(), pdf["n_samples"].tolist())]
    length = pdf["path_length"].astype("Int64").fillna(pd.Series(derived, index=pdf.index, dtype="Int64")).to_numpy(np.int64)
    return {"feature": np.where(inner, pdf["feature"].fillna(-1).to_numpy(np.int64), -1),
            "threshold": pdf["threshold"].fillna(0.0).to_numpy(np.float64),
            "left": np.where(inner, left, 0), "length": np.where(inner, 0, length),
            "roots": np.flatnonzero(node == 0), "depth": int(depth.max())}


def _walked_path_length_sums(forest: dict, x: np.ndarray) -> np.ndarray:
    """Sum over trees of the leaf path length of each row, by walking trees of any size."""
    leaf = forest["feature"] < 0
    feature = np.where(leaf, 0, forest["feature"])
    # No value is above a leaf's threshold, so a row that reached a leaf stays there.
    left = np.where(leaf, np.arange(len(leaf)), forest["left"])
    threshold = np.where(leaf, np.inf, forest["threshold"])
    sums = np.empty(len(x), np.int64)
    # The arrays of a few rows fit the processor's cache.
    for start in range(0, len(x), _ROWS_AT_ONCE):
        rows = x[start:start + _ROWS_AT_ONCE]
        values, first = rows.ravel(), (np.arange(len(rows)) * x.shape[1])[:, None]
        node = np.repeat(forest["roots"][None, :], len(rows), axis=0)
        for _ in range(forest["depth"]):
            # The right child follows the left one, because nodes are in order of their numbers.
            node = left.take(node) + (values.take(first + feature.take(node)) > threshold.take(node))
        sums[start:start + len(rows)] = forest["length"].take(node).sum(axis=1)
    return sums


def _leaf_places(forest: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the number of the first leaf below it, in order within its tree, and how many leaves are below it.

    Nodes that can't be reached from a root have none.
    """
    left, leaf = forest["left"], forest["feature"] < 0
    levels, first, count = [forest["roots"]], np.zeros(len(leaf), np.int64), np.zeros(len(leaf), np.int64)
    while len(levels[-1]):
        count[levels[-1]] = 1
        inner = levels[-1][~leaf[levels[-1]]]
        levels[-1] = inner
        levels.append(np.concatenate([left[inner], left[inner] + 1]))
    for inner in reversed(levels):
        count[inner] = count[left[inner]] + count[left[inner] + 1]
    for inner in levels:
        first[left[inner]] = first[inner]
        first[left[inner] + 1] = first[inner] + count[left[inner]]
    return first, count


def _without(first: np.ndarray, count: np.ndarray, words: int) -> np.ndarray:
    """For each range of leaves, all bits but those of the range."""
    starts = 64 * np.arange(words)
    low, high = (np.clip(edge[:, None] - starts, 0, 64).astype(np.uint64) for edge in (first, first + count))
    upto = np.array([(1 << bit) - 1 for bit in range(65)], np.uint64)
    return ~(upto[high] ^ upto[low])


def _leaf_tables(forest: dict, first: np.ndarray, count: np.ndarray, trees: slice) -> tuple[list, np.ndarray]:
    """Where rows can end by each feature alone, as one bit for each leaf of the trees, and the path lengths by bit.

    For a feature: its thresholds in order, and a row of bits for each gap between them.
    """
    begin = forest["roots"][trees]
    stop = forest["roots"][trees.stop] if trees.stop < len(forest["roots"]) else len(first)
    words = -(-count[begin] // 64)
    base = np.repeat(64 * (np.cumsum(words) - words), np.diff([*begin, stop]))
    nodes, total = np.arange(begin[0], stop), int(words.sum())
    place = np.zeros(len(first), np.int64)
    place[nodes] = first[nodes] + base
    nodes = nodes[count[nodes] > 0]
    tables = []
    for feature in np.unique(forest["feature"][nodes]):
        if feature >= 0:
            own = nodes[forest["feature"][nodes] == feature]
            own = own[np.argsort(forest["threshold"][own])]
            left, every = forest["left"][own], np.full((1, total), ~np.uint64(0))
            above = np.bitwise_and.accumulate(np.vstack([every, _without(place[left], count[left], total)]))
            upto = np.bitwise_and.accumulate(np.vstack([every, _without(place[left + 1], count[left + 1], total)[::-1]]))[::-1]
            tables.append((feature, forest["threshold"][own], above & upto))
    leaves = nodes[forest["feature"][nodes] < 0]
    # A word with one bit set is a power of two, whose exponent as a double is 1,023 more than the bit's place.
    lengths = np.zeros((total, 1023 + 64), np.int64)
    lengths[place[leaves] // 64, 1023 + place[leaves] % 64] = forest["length"][leaves]
    # No leaf stands for the bits that a tree leaves over.
    used = np.zeros(total * 64, bool)
    used[place[leaves]] = True
    mask = np.packbits(used, bitorder="little").view(np.uint64)
    return [(f, t, bits & mask) for f, t, bits in tables] or [(0, np.empty(0), mask[None, :])], lengths


def path_length_finder(forest: dict) -> Callable[[np.ndarray], np.ndarray]:
    """A function for the sum over trees of the leaf path length of each row, in 1e-9 units.

    Each feature alone leaves some leaves of a tree possible, and all together
    leave one.  So a row needs one search and one table row for each feature.
    """
    first, count = _leaf_places(forest)
    if len(count) > _MOST_NODES or count.max() > _MOST_LEAVES:
        return partial(_walked_path_length_sums, forest)
    blocks = [_leaf_tables(forest, first, count, slice(tree, tree + _TREES_AT_ONCE))
              for tree in range(0, len(forest["roots"]), _TREES_AT_ONCE)]

    def find(x: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(x), np.int64)
        for tables, lengths in blocks:
            offsets = np.arange(len(lengths)) * lengths.shape[1]
            gaps = [np.searchsorted(thresholds, x[:, feature]) for feature, thresholds, _ in tables]
            for start in range(0, len(x), _ROWS_AT_ONCE):
                rows = slice(start, start + _ROWS_AT_ONCE)
                ends = tables[0][2].take(gaps[0][rows], axis=0)
                for gap, (_, _, bits) in zip(gaps[1:], tables[1:]):
                    ends &= bits.take(gap[rows], axis=0)
                exponents = ends.astype(np.float64).view(np.int64) >> 52
                sums[rows] += lengths.take(exponents + offsets).sum(axis=1)
        return sums

    return find


def path_length_sums(forest: dict, x: np.ndarray) -> np.ndarray:
    """Sum over trees of the leaf path length of each row, in 1e-9 units."""
    return path_length_finder(forest)(x)


def score_with_forest(matrix: DataFrame, nodes: DataFrame, cols=FEATURE_COLUMNS,
                      id_col: str = "transaction_id", most_nodes: int = MAX_BROADCAST_NODES, keep: tuple[str, ...] = ()) -> DataFrame:
    """``transaction_id``, the columns to ``keep``, and ``anomaly_score_raw``: 2^(-mean path length / c(psi)).

    A forest of more than ``most_nodes`` nodes is applied in blocks of trees, one
    after the other, and each row's path lengths are added up.
    """
    cols = list(cols)
    ship_to_executors()
    blocks, n_trees, psi = _tree_blocks(nodes, most_nodes)
    norm = average_path_length(psi)
    rows = matrix.select(F.col(id_col).cast("string").alias("transaction_id"), *keep, *[finite_or_zero(F.col(c)).alias(c) for c in cols],
                         F.lit(0).cast("long").alias("_length"))

    def walk(shared, kept: list[str]):
        def add(batches):
            find = path_length_finder(shared.value)
            for pdf in batches:
                pdf["_length"] += find(pdf[cols].to_numpy(dtype=float))
                yield pdf[kept]

        return add

    for block, (first, last) in enumerate(blocks, 1):
        shared = matrix.sparkSession.sparkContext.broadcast(_forest_arrays(nodes.filter(F.col("tree_id").between(first, last))))
        kept = rows.columns if block < len(blocks) else ["transaction_id", *keep, "_length"]
        rows = rows.mapInPandas(walk(shared, kept), rows.select(kept).schema)
        if block < len(blocks):
            # One block of trees at a time is held by the executors.
            rows = cut_lineage(rows)
            shared.destroy()
    mean = F.col("_length") / (n_trees * PATH_UNITS)
    score = F.pow(F.lit(2.0), -mean / norm) if norm else F.lit(0.5)
    return rows.select("transaction_id", *keep, score.alias("anomaly_score_raw"))


__all__ = [
    "anomaly_score",
    "feature_matrix",
    "fit_isolation_forest",
    "path_length_sums",
    "score_with_forest",
    "training_sample",
]
