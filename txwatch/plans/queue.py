"""From a scoring run to the published analyst queue, and the dashboard
queries over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_TABLE_COLUMNS
from txwatch.functions.parsing import utc_date
from txwatch.operators import alerts, reports, stays
from txwatch.plans.features import FEATURES_SQL, features
from txwatch.plans.scores import ranked_sql, run_scores
from txwatch.sources.tables import TableStore, cut_lineage, load_input

QUEUE = "analyst_queue"
GOLD_COMMENT = "Ranked analyst queue: one row per transaction the model flags as an outlier."
FILTER_COUNTRIES = ("DE", "EE")
FILTER_TYPES = ("CARD_PAYMENT", "ONLINE_PURCHASE")


def ranked_scored_set(spark: SparkSession, data_dir: str, version: str = alerts.DEFAULT_VERSION,
                      contamination: float = alerts.CONTAMINATION, columns=FEATURE_TABLE_COLUMNS) -> DataFrame:
    """Feature rows scored in the run, with risk, flag and rank helpers.

    ``columns`` names the feature-table columns that the caller reads, beside
    the id: only the features among them are computed.

    The scored set is checkpointed once: ranking starts with a small job over
    it, and the queue and reports then read the stored rows rather than
    recomputing the features.
    """
    wanted = features(spark, data_dir, ["transaction_id", *columns])
    scored = alerts.scored_set(wanted, run_scores(spark, data_dir, version))
    return alerts.with_risk_and_flag(cut_lineage(scored), contamination)


def attach_scores_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.review_rows(ranked_scored_set(spark, data_dir))


def scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.scored_transactions(ranked_scored_set(spark, data_dir))


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = alerts.filter_outliers(ranked_scored_set(spark, data_dir, columns=()))
    return out.select("transaction_id", alerts.RISK, alerts.SCORE, alerts.FLAG)


def rank_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_rows(spark, data_dir).select(alerts.RANK, "transaction_id", alerts.RISK, alerts.SCORE)


def flagged_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The queue's rows with only the named feature-table columns, not ranked."""
    return alerts.filter_outliers(ranked_scored_set(spark, data_dir, columns=columns))


def queue_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ranked queue with only the named feature-table columns."""
    return alerts.with_queue_rank(flagged_rows(spark, data_dir, *columns))


def gold_rows(spark: SparkSession, data_dir: str, version: str = alerts.DEFAULT_VERSION) -> DataFrame:
    """The queue as published, computed without writing it."""
    return alerts.analyst_queue(ranked_scored_set(spark, data_dir, version))


def publish_queue(queue: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the gold table (rows and schema) and read it back."""
    return store.refresh(queue, QUEUE, GOLD_COMMENT)


def publish_queue_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_queue(gold_rows(spark, data_dir), TableStore.fresh(spark, "gold"))


def queue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.queue_kpis(flagged_rows(spark, data_dir))


def filter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    queue = queue_rows(spark, data_dir, "customer_id", "country", "transaction_type", "is_new_country")
    kept = reports.filter_queue(queue, countries=FILTER_COUNTRIES, transaction_types=FILTER_TYPES)
    return kept.select(alerts.RANK, "transaction_id", "customer_id", "country", "transaction_type", "is_new_country",
                       alerts.RISK)


def flagged_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by(flagged_rows(spark, data_dir, "country"), "country")


def flagged_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by(flagged_rows(spark, data_dir, "transaction_type"), "transaction_type")


def amount_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_vs_risk(flagged_rows(spark, data_dir, "amount_eur"))


def queue_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.queue_listing(gold_rows(spark, data_dir))


def customer_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_alert_summary(queue_rows(spark, data_dir, "customer_id", "amount_eur", "country"))


def group_alerts_into_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """A customer's alerts that follow each other within the hour, as one case for the analyst."""
    return stays.alert_cases(queue_rows(spark, data_dir, "customer_id", "transaction_timestamp", "amount_eur"))


def queue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each transaction stayed in the queue, from one scoring run to the next."""
    return stays.queue_stays(load_input(spark, data_dir, "queue_history"))


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = ranked_scored_set(spark, data_dir, columns=["transaction_timestamp"])
    return reports.daily_alert_counts(ranked, utc_date(F.col("transaction_timestamp")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SCORED_SET_SQL = f"""
SELECT f.*, s.anomaly_score_raw
FROM ({FEATURES_SQL}) f
JOIN (SELECT DISTINCT transaction_id, anomaly_score_raw FROM model_scores
      WHERE model_version = 'iforest-300t-v1') s USING (transaction_id)
"""

RANKED_SET_SQL = ranked_sql(SCORED_SET_SQL)

GOLD_SQL = f"""
SELECT CAST(n - below - ties + row_number() OVER (PARTITION BY anomaly_score_raw ORDER BY transaction_id) AS INTEGER)
         AS analyst_queue_rank,
  transaction_id, customer_id, transaction_timestamp, ml_risk_score, anomaly_score_raw, model_outlier_flag,
  amount_eur, currency, country, transaction_type, amount_deviation_ratio, transaction_count_1h,
  transaction_count_24h, is_new_country, distinct_countries_24h
FROM ({RANKED_SET_SQL}) r
WHERE model_outlier_flag = 1
"""

ATTACH_SCORES_SQL = f"""
SELECT transaction_id, generated_scenario, amount_deviation_ratio, transaction_count_1h, transaction_count_24h,
  is_new_country, distinct_countries_24h, anomaly_score_raw, ml_risk_score, model_outlier_flag
FROM ({RANKED_SET_SQL}) r
"""

SCORED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, transaction_timestamp, amount_eur, currency, country, transaction_type,
  amount_deviation_ratio, transaction_count_1h, transaction_count_24h, is_new_country, distinct_countries_24h,
  anomaly_score_raw, ml_risk_score, model_outlier_flag
FROM ({RANKED_SET_SQL}) r
"""

FILTER_OUTLIERS_SQL = f"""
SELECT transaction_id, ml_risk_score, anomaly_score_raw, model_outlier_flag FROM ({RANKED_SET_SQL}) r
WHERE model_outlier_flag = 1
"""

RANK_QUEUE_SQL = f"SELECT analyst_queue_rank, transaction_id, ml_risk_score, anomaly_score_raw FROM ({GOLD_SQL}) g"

PUBLISH_QUEUE_SQL = GOLD_SQL

QUEUE_KPIS_SQL = f"""
SELECT count(*) AS flagged_transactions, max(ml_risk_score) AS max_risk_score, avg(ml_risk_score) AS avg_risk_score
FROM ({GOLD_SQL}) g
"""

FILTER_QUEUE_SQL = f"""
SELECT analyst_queue_rank, transaction_id, customer_id, country, transaction_type, is_new_country, ml_risk_score
FROM ({GOLD_SQL}) g
WHERE country IN ('DE', 'EE') AND transaction_type IN ('CARD_PAYMENT', 'ONLINE_PURCHASE')
"""

FLAGGED_BY_COUNTRY_SQL = f"SELECT country, count(*) AS alerts FROM ({GOLD_SQL}) g GROUP BY country"
FLAGGED_BY_TYPE_SQL = f"SELECT transaction_type, count(*) AS alerts FROM ({GOLD_SQL}) g GROUP BY transaction_type"
AMOUNT_VS_RISK_SQL = f"SELECT transaction_id, amount_eur, ml_risk_score FROM ({GOLD_SQL}) g"
QUEUE_LISTING_SQL = f"""
SELECT analyst_queue_rank, transaction_id, customer_id, ml_risk_score, amount_eur, amount_deviation_ratio
FROM ({GOLD_SQL}) g ORDER BY analyst_queue_rank
"""
CUSTOMER_ALERT_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS alerts, max(ml_risk_score) AS max_risk, sum(amount_eur) AS alerted_amount,
  min(analyst_queue_rank) AS best_rank, count(DISTINCT country) AS countries
FROM ({GOLD_SQL}) g GROUP BY customer_id
"""
DAILY_ALERT_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', transaction_timestamp) AS DATE) AS tx_date, count(*) AS scored,
  count(*) FILTER (WHERE model_outlier_flag = 1) AS alerts,
  count(*) FILTER (WHERE model_outlier_flag = 1) / count(*) AS alert_rate
FROM ({RANKED_SET_SQL}) r GROUP BY 1
"""

ALERT_CASES_SQL = f"""
SELECT customer_id, min(transaction_timestamp) AS first_alert_at, max(transaction_timestamp) AS last_alert_at,
  count(*) AS alerts, sum(amount_eur) AS alerted_amount, max(ml_risk_score) AS max_risk,
  min(analyst_queue_rank) AS best_rank
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY s, transaction_id ROWS UNBOUNDED PRECEDING) AS case_no
  FROM (
    SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY customer_id ORDER BY s, transaction_id) <= 3600 THEN 0 ELSE 1 END
      AS opens
    FROM (SELECT *, CAST(floor(epoch(transaction_timestamp)) AS BIGINT) AS s FROM ({GOLD_SQL}) g) e
  ) o
) c
GROUP BY customer_id, case_no
"""

QUEUE_AGING_SQL = """
WITH runs AS (SELECT scored_at, row_number() OVER (ORDER BY scored_at) AS run, lead(scored_at) OVER (ORDER BY scored_at) AS after
              FROM (SELECT DISTINCT scored_at FROM queue_history) d),
held AS (SELECT *, run - row_number() OVER (PARTITION BY transaction_id ORDER BY run) AS stay
         FROM (SELECT DISTINCT transaction_id, scored_at, ml_risk_score FROM queue_history) h JOIN runs USING (scored_at))
SELECT transaction_id, min(scored_at) AS entered_at,
  CASE WHEN count(after) = count(*) THEN max(after) END AS left_at, count(*) AS runs,
  CAST(floor(epoch(CASE WHEN count(after) = count(*) THEN max(after) ELSE max(scored_at) END) - epoch(min(scored_at))) AS BIGINT)
    AS waited_seconds,
  max(ml_risk_score) AS max_risk
FROM held GROUP BY transaction_id, stay
"""
