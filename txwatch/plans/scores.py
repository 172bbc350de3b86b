"""Jobs over one scoring run's raw scores: flags, risk and the top of the list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.operators import alerts, ranking
from txwatch.sources.tables import load_input

VERSION = alerts.DEFAULT_VERSION
TOP_K = 20


def run_scores(spark: SparkSession, data_dir: str, version: str = VERSION) -> DataFrame:
    return alerts.scores_of_version(load_input(spark, data_dir, "model_scores"), version)


def ranked_scores(spark: SparkSession, data_dir: str, version: str = VERSION,
                  contamination: float = alerts.CONTAMINATION) -> DataFrame:
    return alerts.with_risk_and_flag(run_scores(spark, data_dir, version), contamination)


def flag_by_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_scores(spark, data_dir).select("transaction_id", alerts.SCORE, alerts.FLAG)


def flag_by_fixed_cutoff(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    s = run_scores(spark, data_dir)
    return s.select("transaction_id", alerts.SCORE, ranking.above_cutoff(F.col(alerts.SCORE), cutoff).alias(alerts.FLAG))


def percentile_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_scores(spark, data_dir).select("transaction_id", alerts.SCORE, alerts.RISK)


def approx_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    s = run_scores(spark, data_dir)
    return s.select("transaction_id", alerts.SCORE,
                    ranking.approximate_percentile_risk(s, alerts.SCORE).alias("approx_risk_score"))


def top_risk(ranked: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest-risk rows with their 1-based position (a top-k, then a
    window over at most k rows)."""
    order = [F.col(alerts.RISK).desc(), F.col(alerts.SCORE).desc(), F.col("transaction_id").asc()]
    top = ranked.select("transaction_id", alerts.SCORE, alerts.RISK, alerts.FLAG).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "transaction_id", alerts.SCORE, alerts.RISK, alerts.FLAG)


def top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_risk(ranked_scores(spark, data_dir), TOP_K)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RUN_SCORES_SQL = """
SELECT DISTINCT transaction_id, anomaly_score_raw FROM model_scores WHERE model_version = 'iforest-300t-v1'
"""


def ranked_sql(source: str, contamination: str = "0.03") -> str:
    """below, ties, n, risk and flag over ``source`` (a SQL relation)."""
    return f"""
SELECT *,
  round_even(((below + (ties + 1) / 2.0) / n * 100.0) * 100.0, 0) / 100.0 AS ml_risk_score,
  CAST(CASE WHEN below > (n - 1) * (1 - {contamination}) THEN 1 ELSE 0 END AS BIGINT) AS model_outlier_flag
FROM (
  SELECT *, count(*) OVER () AS n,
    rank() OVER (ORDER BY anomaly_score_raw) - 1 AS below,
    count(*) OVER (PARTITION BY anomaly_score_raw) AS ties
  FROM ({source}) src
) r
"""


FLAG_BY_CONTAMINATION_SQL = f"SELECT transaction_id, anomaly_score_raw, model_outlier_flag FROM ({ranked_sql(RUN_SCORES_SQL)}) r"
FLAG_BY_FIXED_CUTOFF_SQL = f"""
SELECT transaction_id, anomaly_score_raw, CAST(CASE WHEN anomaly_score_raw > 0.5 THEN 1 ELSE 0 END AS BIGINT) AS model_outlier_flag
FROM ({RUN_SCORES_SQL}) s
"""
PERCENTILE_RISK_SQL = f"SELECT transaction_id, anomaly_score_raw, ml_risk_score FROM ({ranked_sql(RUN_SCORES_SQL)}) r"
TOP_RISK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ml_risk_score DESC, anomaly_score_raw DESC, transaction_id) AS INTEGER) AS position,
  transaction_id, anomaly_score_raw, ml_risk_score, model_outlier_flag
FROM ({ranked_sql(RUN_SCORES_SQL)}) r
ORDER BY ml_risk_score DESC, anomaly_score_raw DESC, transaction_id
LIMIT 20
"""
