"""Audit jobs over the bronze feed and the landed JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.operators import alerts, cleaning, quality
from txwatch.plans.queue import RANKED_SET_SQL
from txwatch.plans.scores import run_scores
from txwatch.plans.silver import SILVER_SQL, TYPED_BRONZE_SQL, VALID_SQL_CONDITION, bronze
from txwatch.sources.tables import cut_lineage, load_input

# The folder of landing files, as bronze names it.
SOURCE_ROOT = "/mnt/"


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "tx_json")


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ids(bronze(spark, data_dir))


def malformed_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_lines(landed_lines(spark, data_dir))


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.json_field_inventory(landed_lines(spark, data_dir))


def landed_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_per_file(bronze(spark, data_dir))


def account_for_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the records of each landing file ended up: rejected, repeated, unscored, cleared, queued or still waiting."""
    silver = cleaning.clean_transactions(bronze(spark, data_dir)).select("transaction_id", "source_file")
    kept = cut_lineage(silver.join(run_scores(spark, data_dir), "transaction_id", "left"))
    ranked = alerts.with_risk_and_flag(kept.filter(F.col(alerts.SCORE).isNotNull()))
    landed = landed_lines(spark, data_dir).select(F.concat(F.lit(SOURCE_ROOT), "file_path").alias("source_file"), "body")
    return quality.record_outcomes(bronze(spark, data_dir), kept, ranked, landed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DUPLICATE_REPORT_SQL = """
SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT amount_eur) AS distinct_amounts,
  count(DISTINCT (customer_id, transaction_timestamp, amount_eur, currency, country, transaction_type,
                  generated_scenario)) > 1 AS conflicting,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM tx_feed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""

MALFORMED_LINES_SQL = """
SELECT file_path, line_no,
  CASE WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'blank' ELSE 'not_object' END AS problem,
  CAST(length(body) AS INTEGER) AS body_length
FROM tx_json
WHERE body IS NULL OR regexp_full_match(body, '\\s*') OR json_type(try(json(body))) IS DISTINCT FROM 'OBJECT'
"""

JSON_FIELD_INVENTORY_SQL = """
WITH objects AS (
  SELECT file_path, json(body) AS j FROM tx_json
  WHERE NOT regexp_full_match(body, '\\s*') AND json_type(try(json(body))) = 'OBJECT'),
kv AS (SELECT file_path, unnest(json_keys(j)) AS field, j FROM objects)
SELECT field,
  CASE json_type(j, '$."' || field || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
  count(*) AS lines, count(DISTINCT file_path) AS files
FROM kv GROUP BY ALL
"""

LANDED_ROWS_PER_FILE_SQL = f"""
SELECT source_file, min(ingested_at) AS ingested_at, count(*) AS records,
  count(*) FILTER (WHERE {VALID_SQL_CONDITION}) AS valid,
  count(transaction_id) - count(DISTINCT transaction_id) AS repeated,
  min(transaction_timestamp) AS min_time, max(transaction_timestamp) AS max_time
FROM ({TYPED_BRONZE_SQL}) t GROUP BY source_file
"""

RECORD_OUTCOMES_SQL = f"""
WITH valid AS (SELECT source_file, coalesce({VALID_SQL_CONDITION}, false) AS ok FROM ({TYPED_BRONZE_SQL}) t),
kept AS (
  SELECT s.source_file, CASE r.model_outlier_flag WHEN 1 THEN 'queued' WHEN 0 THEN 'cleared' ELSE 'unscored' END AS outcome
  FROM ({SILVER_SQL}) s LEFT JOIN ({RANKED_SET_SQL}) r USING (transaction_id)),
counts AS (
  SELECT source_file, 'rejected' AS outcome, count(*) AS records FROM valid WHERE NOT ok GROUP BY 1
  UNION ALL
  SELECT source_file, 'repeated', count(*) FILTER (WHERE ok) - (SELECT count(*) FROM kept k WHERE k.source_file = v.source_file)
  FROM valid v GROUP BY 1
  UNION ALL
  SELECT source_file, outcome, count(*) FROM kept GROUP BY 1, 2
  UNION ALL
  SELECT '/mnt/' || file_path, 'waiting', count(*) FROM tx_json WHERE NOT regexp_full_match(body, '\\s*') GROUP BY 1)
SELECT * FROM counts WHERE records > 0
"""
