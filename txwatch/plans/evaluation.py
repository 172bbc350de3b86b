"""Evaluation jobs: flags against planted labels, threshold comparisons and
stage row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.operators import alerts, cleaning, evaluation, profiling
from txwatch.plans.features import features
from txwatch.plans.queue import GOLD_SQL, RANKED_SET_SQL, gold_rows, ranked_scored_set
from txwatch.plans.scores import ranked_sql, run_scores
from txwatch.plans.silver import FILTER_VALID_TRANSACTIONS_SQL, SILVER_SQL, bronze, silver
from txwatch.plans.features import FEATURES_SQL
from txwatch.sources.tables import cut_lineage, load_input

SWEEP = (0.005, 0.01, 0.02, 0.03, 0.05, 0.1)
VERSIONS = ("iforest-300t-v1", "iforest-300t-v2")


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored set with its labels, without the features."""
    return ranked_scored_set(spark, data_dir, columns=["generated_scenario"])


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.binary_labels(labelled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(evaluation.binary_labels(labelled_scores(spark, data_dir)))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.precision_recall(confusion_matrix(spark, data_dir))


def compare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = [("0.03", evaluation.contamination_flag(0.03)), ("auto", evaluation.cutoff_flag(0.5))]
    out = evaluation.threshold_settings(labelled_scores(spark, data_dir), settings)
    return out.select("setting", "alerts", "tp", "fp", "fn", "tn", "precision", "recall")


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = [(str(c), evaluation.contamination_flag(c)) for c in SWEEP]
    out = evaluation.threshold_settings(labelled_scores(spark, data_dir), settings)
    return out.select(F.col("setting").cast("double").alias("contamination"), "alerts", "tp", "fp", "fn",
                      "precision", "recall")


def detection_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = labelled_scores(spark, data_dir)
    return ranked.groupBy("generated_scenario").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col(alerts.FLAG) == 1).cast("long").alias("flagged"),
        (F.count_if(F.col(alerts.FLAG) == 1) / F.count(F.lit(1))).alias("detection_rate"),
        F.avg(alerts.RISK).alias("mean_risk"),
    )


def compare_model_versions(spark: SparkSession, data_dir: str, versions=VERSIONS,
                           contamination: float = alerts.CONTAMINATION) -> DataFrame:
    """Per version, risk and flags over the rows both versions scored."""
    feats = features(spark, data_dir, ["transaction_id", "generated_scenario"])
    first, second = (run_scores(spark, data_dir, v) for v in versions)
    both = cut_lineage(
        feats.join(first.withColumnRenamed(alerts.SCORE, "_s0"), "transaction_id")
        .join(second.withColumnRenamed(alerts.SCORE, "_s1"), "transaction_id")
    )
    flags = []
    for i, v in enumerate(versions):
        ranked = alerts.with_risk_and_flag(both.select("transaction_id", "generated_scenario",
                                                       F.col(f"_s{i}").alias(alerts.SCORE)), contamination)
        flags.append(ranked.select("transaction_id", "generated_scenario", F.col(alerts.FLAG).alias(f"_f{i}")))
    joined = flags[0].join(flags[1].drop("generated_scenario"), "transaction_id")
    actual = evaluation.actual_anomaly()
    shared = F.count_if((F.col("_f0") == 1) & (F.col("_f1") == 1)).cast("long")
    rows = []
    for i, v in enumerate(versions):
        f = F.col(f"_f{i}")
        rows.append(joined.agg(
            F.lit(v).alias("model_version"),
            F.count(F.lit(1)).alias("scored"),
            F.count_if(f == 1).cast("long").alias("alerts"),
            F.count_if((actual == 1) & (f == 1)).cast("long").alias("tp"),
            F.count_if((actual == 0) & (f == 1)).cast("long").alias("_fp"),
            F.count_if((actual == 1) & (f == 0)).cast("long").alias("_fn"),
            shared.alias("shared_alerts"),
        ))
    out = reduce(DataFrame.unionByName, rows)
    tp = F.col("tp")
    return out.select("model_version", "scored", "alerts", "tp", evaluation.precision(tp, F.col("_fp")).alias("precision"),
                      evaluation.recall(tp, F.col("_fn")).alias("recall"), "shared_alerts")


def calibrate_cutoff_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, precision and recall of every risk cut-off over the queues of past runs.

    An alert is investigated once, in the first run that queued it; the planted
    label is the outcome.
    """
    history = load_input(spark, data_dir, "queue_history")
    first = F.min(F.struct("scored_at", alerts.RISK))[alerts.RISK]
    investigated = history.groupBy("transaction_id").agg(first.alias(alerts.RISK))
    outcomes = silver(spark, data_dir).select("transaction_id", evaluation.actual_anomaly().alias("actual_anomaly"))
    runs = history.select("scored_at").distinct().count()
    return evaluation.cutoff_outcomes(investigated.join(outcomes, "transaction_id"), runs)


def scenario_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_distribution(silver(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (and flagged rows) at each stage from bronze to the queue."""
    raw = bronze(spark, data_dir)
    valid = cleaning.filter_valid(cleaning.cast_transactions(raw))
    ranked = labelled_scores(spark, data_dir)
    stages = [
        ("bronze", profiling.row_counts(raw)),
        ("valid", profiling.row_counts(valid)),
        ("silver", profiling.row_counts(silver(spark, data_dir))),
        ("features", profiling.row_counts(features(spark, data_dir, ["transaction_id"]))),
        ("scored", profiling.row_counts(ranked, alerts.FLAG)),
        ("queue", profiling.row_counts(alerts.filter_outliers(ranked), alerts.FLAG)),
    ]
    parts = [df.select(F.lit(name).alias("stage"), "rows", "flagged") for name, df in stages]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ACTUAL = "CASE WHEN generated_scenario IS NOT DISTINCT FROM 'NORMAL' THEN 0 ELSE 1 END"

BINARY_LABELS_SQL = f"""
SELECT transaction_id, generated_scenario, CAST({_ACTUAL} AS BIGINT) AS actual_anomaly,
  model_outlier_flag AS predicted_anomaly
FROM ({RANKED_SET_SQL}) r
"""

CONFUSION_MATRIX_SQL = f"""
SELECT count(*) FILTER (WHERE actual_anomaly = 1 AND predicted_anomaly = 1) AS tp,
  count(*) FILTER (WHERE actual_anomaly = 0 AND predicted_anomaly = 1) AS fp,
  count(*) FILTER (WHERE actual_anomaly = 1 AND predicted_anomaly = 0) AS fn,
  count(*) FILTER (WHERE actual_anomaly = 0 AND predicted_anomaly = 0) AS tn
FROM ({BINARY_LABELS_SQL}) b
"""

PRECISION_RECALL_SQL = f"""
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM ({CONFUSION_MATRIX_SQL}) c
"""


def _settings_sql(settings: list[tuple[str, str]], with_tn: bool = True) -> str:
    parts = []
    for name, flag in settings:
        parts.append(f"""
SELECT '{name}' AS setting, count(*) FILTER (WHERE f = 1) AS alerts,
  count(*) FILTER (WHERE a = 1 AND f = 1) AS tp, count(*) FILTER (WHERE a = 0 AND f = 1) AS fp,
  count(*) FILTER (WHERE a = 1 AND f = 0) AS fn, count(*) FILTER (WHERE a = 0 AND f = 0) AS tn
FROM (SELECT {_ACTUAL} AS a, {flag} AS f FROM ({RANKED_SET_SQL}) r) x""")
    return "\nUNION ALL\n".join(parts)


COMPARE_THRESHOLDS_SQL = f"""
SELECT setting, alerts, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM ({_settings_sql([('0.03', 'model_outlier_flag'), ('auto', 'CASE WHEN anomaly_score_raw > 0.5 THEN 1 ELSE 0 END')])}) s
"""

CONTAMINATION_SWEEP_SQL = f"""
SELECT CAST(setting AS DOUBLE) AS contamination, alerts, tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM ({_settings_sql([(str(c), f'CASE WHEN below > (n - 1) * (1 - {c}) THEN 1 ELSE 0 END') for c in SWEEP])}) s
"""

DETECTION_BY_SCENARIO_SQL = f"""
SELECT generated_scenario, count(*) AS transactions,
  count(*) FILTER (WHERE model_outlier_flag = 1) AS flagged,
  count(*) FILTER (WHERE model_outlier_flag = 1) / count(*) AS detection_rate,
  avg(ml_risk_score) AS mean_risk
FROM ({RANKED_SET_SQL}) r GROUP BY generated_scenario
"""

_BOTH_SQL = f"""
SELECT f.transaction_id, f.generated_scenario, a.anomaly_score_raw AS s0, b.anomaly_score_raw AS s1
FROM ({FEATURES_SQL}) f
JOIN (SELECT DISTINCT transaction_id, anomaly_score_raw FROM model_scores WHERE model_version = 'iforest-300t-v1') a
  USING (transaction_id)
JOIN (SELECT DISTINCT transaction_id, anomaly_score_raw FROM model_scores WHERE model_version = 'iforest-300t-v2') b
  USING (transaction_id)
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH both_runs AS ({_BOTH_SQL}),
r0 AS ({ranked_sql("SELECT transaction_id, generated_scenario, s0 AS anomaly_score_raw FROM both_runs")}),
r1 AS ({ranked_sql("SELECT transaction_id, generated_scenario, s1 AS anomaly_score_raw FROM both_runs")}),
j AS (SELECT r0.transaction_id, {_ACTUAL.replace('generated_scenario', 'r0.generated_scenario')} AS a,
        r0.model_outlier_flag AS f0, r1.model_outlier_flag AS f1 FROM r0 JOIN r1 USING (transaction_id)),
c AS (
  SELECT 'iforest-300t-v1' AS model_version, count(*) AS scored, count(*) FILTER (WHERE f0 = 1) AS alerts,
    count(*) FILTER (WHERE a = 1 AND f0 = 1) AS tp, count(*) FILTER (WHERE a = 0 AND f0 = 1) AS fp,
    count(*) FILTER (WHERE a = 1 AND f0 = 0) AS fn, count(*) FILTER (WHERE f0 = 1 AND f1 = 1) AS shared_alerts FROM j
  UNION ALL
  SELECT 'iforest-300t-v2', count(*), count(*) FILTER (WHERE f1 = 1),
    count(*) FILTER (WHERE a = 1 AND f1 = 1), count(*) FILTER (WHERE a = 0 AND f1 = 1),
    count(*) FILTER (WHERE a = 1 AND f1 = 0), count(*) FILTER (WHERE f0 = 1 AND f1 = 1) FROM j)
SELECT model_version, scored, alerts, tp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, shared_alerts
FROM c
"""

SCENARIO_DISTRIBUTION_SQL = f"""
SELECT generated_scenario, count(*) AS transactions FROM ({SILVER_SQL}) s
GROUP BY generated_scenario ORDER BY generated_scenario NULLS FIRST
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS stage, count(*) AS rows, 0::BIGINT AS flagged FROM tx_feed
UNION ALL SELECT 'valid', count(*), 0 FROM ({FILTER_VALID_TRANSACTIONS_SQL}) v
UNION ALL SELECT 'silver', count(*), 0 FROM ({SILVER_SQL}) s
UNION ALL SELECT 'features', count(*), 0 FROM ({FEATURES_SQL}) f
UNION ALL SELECT 'scored', count(*), count(*) FILTER (WHERE model_outlier_flag = 1) FROM ({RANKED_SET_SQL}) r
UNION ALL SELECT 'queue', count(*), count(*) FILTER (WHERE model_outlier_flag = 1) FROM ({GOLD_SQL}) g
"""

CALIBRATE_CUTOFF_SQL = f"""
WITH first_runs AS (
  SELECT transaction_id, min_by(ml_risk_score, scored_at) AS risk FROM queue_history GROUP BY transaction_id),
investigated AS (SELECT risk, {_ACTUAL} AS a FROM first_runs JOIN ({SILVER_SQL}) s USING (transaction_id))
SELECT c.risk AS cutoff, count(*) AS alerts,
  count(*) / (SELECT count(DISTINCT scored_at) FROM queue_history) AS alerts_per_run,
  CAST(sum(a) AS BIGINT) AS confirmed, sum(a) / count(*) AS precision,
  coalesce(sum(a) / nullif((SELECT sum(a) FROM investigated), 0), 0.0) AS recall
FROM (SELECT DISTINCT risk FROM investigated) c JOIN investigated i ON i.risk >= c.risk
GROUP BY c.risk
"""
