"""Modelling jobs: fit and store an isolation forest, score with it, and the
end-to-end train, score and publish job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_COLUMNS
from txwatch.functions.parsing import utc_date
from txwatch.operators import alerts, evaluation, explain, forest
from txwatch.plans.features import FEATURE_MATRIX_SQL, features
from txwatch.plans.queue import publish_queue
from txwatch.sources.tables import TableStore, cut_lineage, load_input

FOREST = "isolation_forest"
CANDIDATE = "isolation_forest_candidate"
FOREST_COMMENT = "Isolation forest: one row per tree node in heap numbering."


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix, checkpointed: fitting counts and samples it and
    scoring reads it again, so the features are computed once."""
    return cut_lineage(forest.feature_matrix(features(spark, data_dir)))


def fit_and_store(matrix: DataFrame, store: TableStore, seed: int = forest.SEED) -> DataFrame:
    """Fit the forest on the matrix and store it as the ``isolation_forest`` table."""
    nodes = forest.fit_isolation_forest(matrix, seed=seed)
    return store.refresh(nodes, FOREST, FOREST_COMMENT)


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_store(_matrix(spark, data_dir), TableStore.fresh(spark, "forest"))


def score_with_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = _matrix(spark, data_dir)
    nodes = fit_and_store(matrix, TableStore.fresh(spark, "forest"))
    return forest.score_with_forest(matrix, nodes)


def saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "iforest_nodes").dropDuplicates(["tree_id", "node_id"])


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.score_with_forest(features(spark, data_dir), saved_forest(spark, data_dir))


def _trained_and_ranked(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    table = cut_lineage(features(spark, data_dir))
    matrix = forest.feature_matrix(table)
    nodes = fit_and_store(matrix, store)
    scored = alerts.scored_set(table, forest.score_with_forest(matrix, nodes))
    return alerts.with_risk_and_flag(cut_lineage(scored), alerts.CONTAMINATION)


def train_score_publish_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store the forest, score every feature row, flag the top 3% and
    publish the ranked queue; returns the stored gold rows."""
    store = TableStore.fresh(spark, "model")
    ranked = _trained_and_ranked(spark, data_dir, store)
    return publish_queue(alerts.analyst_queue(ranked), store)


def evaluate_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = _trained_and_ranked(spark, data_dir, TableStore.fresh(spark, "model"))
    return evaluation.precision_recall(evaluation.confusion_matrix(evaluation.binary_labels(ranked)))


def explain_queue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the score of every flagged transaction, for the analyst."""
    table = cut_lineage(features(spark, data_dir, ["transaction_id", *FEATURE_COLUMNS]))
    nodes = cut_lineage(saved_forest(spark, data_dir))
    scores = alerts.with_risk_and_flag(cut_lineage(forest.score_with_forest(table, nodes)))
    flagged = alerts.filter_outliers(scores).select("transaction_id", alerts.SCORE)
    return explain.feature_effects(table.join(flagged, "transaction_id"), nodes)


def backtest(matrix: DataFrame, month: str = "month") -> DataFrame:
    """Alerts of each month by a forest fitted on all earlier months, compared with the labels.

    ``matrix`` has the features, the label and the month.  The months are
    tested one after another; each leaves one row.
    """
    columns = "month date, trained_on long, tested long, anomalies long, alerts long, tp long"
    sizes = [tuple(r) for r in matrix.groupBy(month).count().orderBy(month).collect()]  # one row per month
    rows, earlier = [], 0
    for start, tested in sizes:
        if earlier:
            nodes = cut_lineage(forest.fit_isolation_forest(matrix.filter(F.col(month) < F.lit(start)), n_rows=earlier))
            now = matrix.filter(F.col(month) == F.lit(start))
            scores = alerts.with_risk_and_flag(cut_lineage(forest.score_with_forest(now, nodes)))
            labelled = now.select("transaction_id", evaluation.actual_anomaly().alias("actual")).join(scores, "transaction_id")
            flag = F.col(alerts.FLAG) == 1
            found = labelled.agg(F.sum("actual"), F.count_if(flag), F.count_if(flag & (F.col("actual") == 1))).first()
            rows.append((start, earlier, tested, *found))
        earlier += tested
    tp = F.col("tp")
    return matrix.sparkSession.createDataFrame(rows, columns).withColumns(
        {"precision": evaluation.ratio(tp, F.col("alerts")), "recall": evaluation.ratio(tp, F.col("anomalies"))})


def _monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix with the UTC month of each transaction, computed once."""
    table = features(spark, data_dir, ["transaction_id", "transaction_timestamp", "generated_scenario", *FEATURE_COLUMNS])
    month = F.trunc(utc_date("transaction_timestamp"), "month").alias("month")
    finite = [forest.finite_or_zero(F.col(c)).alias(c) for c in FEATURE_COLUMNS]
    return cut_lineage(table.select("transaction_id", "generated_scenario", month, *finite))


def backtest_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall on months that the model was not trained on."""
    return backtest(_monthly_matrix(spark, data_dir))


def replace_if_better(matrix: DataFrame, store: TableStore, month: str = "month", seed: int = forest.SEED) -> DataFrame:
    """Fit a forest on all months but the newest, and use it if it ranks that month's anomalies better.

    The forest in use is the store's ``isolation_forest`` table; the new one is
    stored beside it, and takes its place only with a higher ``roc_auc``.  One row
    per model, with ``in_use`` as it is afterwards.  A history of one month
    can't be tested and raises an error, as an empty one does.
    """
    newest = matrix.agg(F.max(month)).first()[0]
    fitted = forest.fit_isolation_forest(matrix.filter(F.col(month) < F.lit(newest)), seed=seed)
    models = {"new": store.refresh(fitted, CANDIDATE, FOREST_COMMENT), "saved": store.read(FOREST)}
    tested = matrix.filter(F.col(month) == F.lit(newest))
    labels = tested.select("transaction_id", evaluation.actual_anomaly().alias("actual_anomaly"))
    found = {name: tuple(evaluation.ranking_quality(labels.join(forest.score_with_forest(tested, nodes), "transaction_id")).first())
             for name, nodes in models.items()}
    new, saved = found["new"][-1], found["saved"][-1]
    better = new is not None and new > saved
    if better:
        store.refresh(models["new"], FOREST, FOREST_COMMENT)
    rows = [(name, *found[name], int(better == (name == "new"))) for name in models]
    return matrix.sparkSession.createDataFrame(rows, "model string, tested long, anomalies long, roc_auc double, in_use int")


def retrain_and_replace_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the past and let it replace the saved one if it does better on the newest month."""
    store = TableStore.fresh(spark, "retrain")
    store.refresh(saved_forest(spark, data_dir), FOREST, FOREST_COMMENT)
    return replace_if_better(_monthly_matrix(spark, data_dir), store)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): walk every tree of the stored forest, one join per
# level (depth is at most 8), and average the leaf path lengths.

def _walk_sql(levels: int = 8) -> str:
    value = "CASE n.feature " + " ".join(f"WHEN {i} THEN l.{c}" for i, c in enumerate(FEATURE_COLUMNS)) + " END"
    steps = ["l0 AS (SELECT m.*, t.tree_id, 0 AS node FROM m, (SELECT DISTINCT tree_id FROM nodes) t)"]
    for i in range(levels):
        steps.append(
            f"l{i + 1} AS (SELECT l.* EXCLUDE (node), CASE WHEN n.feature IS NULL THEN l.node "
            f"WHEN {value} <= n.threshold THEN 2 * l.node + 1 ELSE 2 * l.node + 2 END AS node "
            f"FROM l{i} l JOIN nodes n ON n.tree_id = l.tree_id AND n.node_id = l.node)"
        )
    return ",\n".join(steps)


SCORE_WITH_SAVED_FOREST_SQL = f"""
WITH m AS ({FEATURE_MATRIX_SQL}),
nodes AS (SELECT DISTINCT * FROM iforest_nodes),
params AS (SELECT max(n_samples) AS psi, (SELECT count(DISTINCT tree_id) FROM nodes) AS trees
           FROM nodes WHERE node_id = 0),
{_walk_sql()}
SELECT l.transaction_id,
  CASE WHEN p.psi <= 1 THEN 0.5
       ELSE pow(2.0, -(sum(n.path_length) / p.trees / 1e9)
                 / CASE WHEN p.psi = 2 THEN 1.0
                        ELSE 2 * (ln(p.psi - 1) + 0.5772156649) - 2.0 * (p.psi - 1) / p.psi END) END
    AS anomaly_score_raw
FROM l8 l JOIN nodes n ON n.tree_id = l.tree_id AND n.node_id = l.node, params p
GROUP BY l.transaction_id, p.psi, p.trees
"""
