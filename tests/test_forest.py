import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from txwatch.functions.columns import FEATURE_COLUMNS
from txwatch.operators import forest
from txwatch.plans import model

MATRIX = "transaction_id string, generated_scenario string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)


def _matrix(spark, rows):
    return spark.createDataFrame(rows, MATRIX)


def test_single_outlying_value_scores_above_the_rest(spark):
    m = _matrix(spark, [(f"r{i}", "NORMAL", v, 1.0, 1.0, 0.0, 1.0) for i, v in enumerate([0.0, 0.0, 0.0, 10.0])])
    nodes = forest.fit_isolation_forest(m, seed=7)
    out = {r.transaction_id: r.anomaly_score_raw for r in forest.score_with_forest(m, nodes).collect()}
    assert out["r0"] == pytest.approx(0.437660, abs=1e-6)
    assert out["r3"] == pytest.approx(0.687744, abs=1e-6)


def test_identical_rows_score_one_half(spark):
    m = _matrix(spark, [(f"r{i}", "NORMAL", 1.0, 2.0, 3.0, 0.0, 1.0) for i in range(5)])
    scores = [r.anomaly_score_raw for r in forest.score_with_forest(m, forest.fit_isolation_forest(m)).collect()]
    assert scores == pytest.approx([0.5] * 5)


def test_non_finite_features_become_zero(spark):
    df = spark.createDataFrame([("a", "NORMAL", None, float("nan"), float("inf"), float("-inf"), 2.0)], MATRIX)
    row = forest.feature_matrix(df).first()
    assert [row[c] for c in FEATURE_COLUMNS] == [0.0, 0.0, 0.0, 0.0, 2.0]


def test_fit_is_reproducible_and_ignores_labels(spark, sf_small):
    m = model._matrix(spark, sf_small)
    first = sorted(forest.fit_isolation_forest(m).collect())
    relabelled = m.withColumn("generated_scenario", F.lit("X"))
    assert first == sorted(forest.fit_isolation_forest(relabelled).collect())
    roots = [r for r in first if r.node_id == 0]
    assert len(roots) == 300 and {r.n_samples for r in roots} == {256}
    by_key = {(r.tree_id, r.node_id): r for r in first}
    for r in first:
        if r.feature is not None:
            left, right = by_key[(r.tree_id, 2 * r.node_id + 1)], by_key[(r.tree_id, 2 * r.node_id + 2)]
            assert left.n_samples + right.n_samples == r.n_samples


def test_saved_forest_scores_match_reference_sql(spark, sf_small):
    assert_matches_sql(model.score_with_saved_forest(spark, sf_small), model.SCORE_WITH_SAVED_FOREST_SQL,
                       sf_small, key=["transaction_id"], tol=1e-9)


def test_scores_do_not_depend_on_partition_count(spark, sf_small):
    feats = model.features(spark, sf_small)
    nodes = model.saved_forest(spark, sf_small)
    a = sorted(forest.score_with_forest(feats, nodes).collect())
    b = sorted(forest.score_with_forest(feats.repartition(5), nodes).collect())
    assert a == b


def test_large_forests_are_applied_in_blocks_of_trees(spark, sf_small):
    feats = forest.cut_lineage(model.features(spark, sf_small))
    nodes = model.saved_forest(spark, sf_small)
    whole = sorted(forest.score_with_forest(feats, nodes).collect())
    assert len(forest._tree_blocks(nodes, 10_000)[0]) > 2
    assert sorted(forest.score_with_forest(feats, nodes, most_nodes=10_000).collect()) == whole
    few = nodes.filter("tree_id < 4")
    assert len(forest._tree_blocks(few, 1)[0]) == 4
    assert sorted(forest.score_with_forest(feats, few, most_nodes=1).collect()) == sorted(forest.score_with_forest(feats, few).collect())


def test_each_row_ends_at_its_own_leaf_also_beyond_one_block_of_rows():
    """One tree of a root with two leaves, one of which is a split further down (made up for this test)."""
    tree = {"feature": np.array([1, -1, 0, -1, -1]), "threshold": np.array([5.0, 0.0, 2.0, 0.0, 0.0]), "left": np.array([1, 0, 3, 0, 0]),
            "length": np.array([0, 10, 0, 200, 3000]), "roots": np.array([0]), "depth": 2}
    x = np.array([[i % 5, i % 11] for i in range(2_500)], dtype=float)
    expected = [10 if b <= 5 else 200 if a <= 2 else 3000 for a, b in x]
    assert forest.path_length_sums(tree, x).tolist() == expected
    assert forest.path_length_sums(tree, x[:0]).tolist() == []


def test_looked_up_leaves_are_those_of_the_walk(monkeypatch):
    """Trees of one to some 120 leaves, and rows on and beside their thresholds (made up for this test)."""
    draw = np.random.default_rng(4)
    names = [f"f{i}" for i in range(3)]
    trees = [forest._grow_tree(pd.DataFrame(draw.integers(0, 40, (size, 3)), columns=names).assign(tree_id=t, slot=range(size)), names, 7, 8)
             for t, size in enumerate([1, 2, 3, 200] + [30] * 40 + [250])]
    nodes = pd.concat(trees).sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    place = {key: i for i, key in enumerate(zip(nodes["tree_id"], nodes["node_id"]))}
    inner = nodes["feature"].notna().to_numpy()
    arrays = {"feature": nodes["feature"].fillna(-1).to_numpy(np.int64), "threshold": nodes["threshold"].fillna(0.0).to_numpy(float),
              "left": np.array([place.get((t, 2 * n + 1), 0) for t, n in zip(nodes["tree_id"], nodes["node_id"])]),
              "length": nodes["path_length"].fillna(0).to_numpy(np.int64), "roots": np.flatnonzero(nodes["node_id"] == 0), "depth": 8}
    # An inner node that lost its feature is a leaf, and the nodes below it are out of reach.
    lost = place[3, 2]
    assert inner[lost]
    arrays["feature"][lost], arrays["left"][lost], arrays["length"][lost] = -1, 0, 5
    x = np.vstack([draw.integers(-1, 42, (1500, 3)), draw.choice(arrays["threshold"][inner], (1500, 3))]).astype(float)
    found = forest.path_length_sums(arrays, x).tolist()
    assert forest._leaf_places(arrays)[1].max() > 64
    monkeypatch.setattr(forest, "_MOST_LEAVES", 0)
    assert forest.path_length_sums(arrays, x).tolist() == found


def test_columns_to_keep_stay_beside_the_scores(spark):
    m = _matrix(spark, [(f"r{i}", "NORMAL", float(i), 1.0, 1.0, 0.0, 1.0) for i in range(4)])
    nodes = forest.fit_isolation_forest(m, seed=7)
    scores = forest.score_with_forest(m.withColumn("place", F.substring("transaction_id", 2, 1)), nodes, keep=("place",))
    assert {(r.transaction_id, r.place) for r in scores.collect()} == {(f"r{i}", str(i)) for i in range(4)}
