"""Bronze to silver jobs: typing, normalising, validating, de-duplicating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.parsing import utc_date
from txwatch.operators import cleaning
from txwatch.operators.features import EPOCH, with_event_epoch
from txwatch.sources.tables import TableStore, load_input

SILVER_COMMENT = "One valid, typed and normalised row per transaction id, the copy loaded first."
QUARANTINE_COMMENT = "Bronze records dropped by cleaning, as sent, with the first failed check."


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "tx_feed")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from the bronze feed (not stored)."""
    return cleaning.clean_transactions(bronze(spark, data_dir))


def cast_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_transactions(bronze(spark, data_dir))


def normalize_transaction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["transaction_id", "customer_id", "currency", "country", "transaction_type", "generated_scenario", "source_file"]
    return cleaning.normalize_codes(bronze(spark, data_dir).select(*cols))


def filter_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid(cleaning.cast_transactions(bronze(spark, data_dir)))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir)


def refresh_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from all of bronze and return the stored rows."""
    store = TableStore.fresh(spark, "silver")
    return store.refresh(silver(spark, data_dir), "silver_transactions", SILVER_COMMENT)


def quarantine_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected bronze record to a quarantine table and return it."""
    store = TableStore.fresh(spark, "quarantine")
    rejects = cleaning.rejected_transactions(bronze(spark, data_dir))
    return store.refresh(rejects, "quarantined_transactions", QUARANTINE_COMMENT)


def transaction_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_epoch(silver(spark, data_dir)).select("transaction_id", EPOCH)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC load day: rows, rows more than a day late, the largest lag and
    the earliest transaction time loaded."""
    s = silver(spark, data_dir)
    lag = F.floor(
        (F.unix_micros("ingested_at") - F.unix_micros("transaction_timestamp")) / F.lit(1_000_000)
    ).cast("long")
    return (
        s.select(utc_date("ingested_at").alias("load_date"), lag.alias("lag"), "transaction_timestamp")
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > 86400).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
            F.min("transaction_timestamp").alias("earliest_time"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views by name).

TYPED_BRONZE_SQL = r"""
SELECT
  CAST(transaction_id AS VARCHAR) AS transaction_id,
  CAST(customer_id AS VARCHAR) AS customer_id,
  CASE WHEN regexp_full_match(transaction_timestamp,
         '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(CASE WHEN regexp_matches(transaction_timestamp, '(Z|[+-]\d{2}:\d{2})$')
                          THEN transaction_timestamp ELSE transaction_timestamp || 'Z' END AS TIMESTAMPTZ)
  END AS transaction_timestamp,
  CASE WHEN regexp_full_match(amount_eur, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         OR amount_eur IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
       THEN TRY_CAST(amount_eur AS DOUBLE) END AS amount_eur,
  currency, country, transaction_type, generated_scenario,
  ingested_at, source_file
FROM tx_feed
"""

NORMALIZED_SQL = f"""
SELECT transaction_id, customer_id, transaction_timestamp, amount_eur,
  upper(trim(currency, ' ')) AS currency, upper(trim(country, ' ')) AS country,
  upper(trim(transaction_type, ' ')) AS transaction_type,
  upper(trim(generated_scenario, ' ')) AS generated_scenario,
  ingested_at, source_file
FROM ({TYPED_BRONZE_SQL}) typed
"""

VALID_SQL_CONDITION = """transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND transaction_timestamp IS NOT NULL AND amount_eur IS NOT NULL AND amount_eur > 0"""

SILVER_SQL = f"""
SELECT transaction_id, customer_id, transaction_timestamp, amount_eur, currency, country,
       transaction_type, generated_scenario, ingested_at, source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at NULLS FIRST, source_file NULLS FIRST, customer_id NULLS FIRST,
             transaction_timestamp NULLS FIRST, amount_eur NULLS FIRST, currency NULLS FIRST,
             country NULLS FIRST, transaction_type NULLS FIRST, generated_scenario NULLS FIRST) AS rn
  FROM ({NORMALIZED_SQL}) n
  WHERE {VALID_SQL_CONDITION}
) ranked
WHERE rn = 1
"""

CAST_TRANSACTIONS_SQL = TYPED_BRONZE_SQL

NORMALIZE_TRANSACTION_CODES_SQL = """
SELECT transaction_id, customer_id,
  upper(trim(currency, ' ')) AS currency, upper(trim(country, ' ')) AS country,
  upper(trim(transaction_type, ' ')) AS transaction_type,
  upper(trim(generated_scenario, ' ')) AS generated_scenario, source_file
FROM tx_feed
"""

FILTER_VALID_TRANSACTIONS_SQL = f"SELECT * FROM ({TYPED_BRONZE_SQL}) t WHERE {VALID_SQL_CONDITION}"

QUARANTINE_SQL = f"""
SELECT b.transaction_id, b.customer_id, b.transaction_timestamp, b.amount_eur, b.source_file, b.ingested_at,
  CASE WHEN t.transaction_id IS NULL THEN 'missing_transaction_id'
       WHEN t.customer_id IS NULL THEN 'missing_customer_id'
       WHEN t.transaction_timestamp IS NULL THEN 'bad_timestamp'
       WHEN t.amount_eur IS NULL THEN 'bad_amount'
       WHEN t.amount_eur <= 0 THEN 'non_positive_amount' END AS reason
FROM (SELECT *, row_number() OVER () AS rid FROM tx_feed) b
JOIN (SELECT *, row_number() OVER () AS rid FROM ({TYPED_BRONZE_SQL}) x) t USING (rid)
WHERE NOT ({VALID_SQL_CONDITION.replace('transaction_id', 't.transaction_id').replace('customer_id', 't.customer_id').replace('transaction_timestamp', 't.transaction_timestamp').replace('amount_eur', 't.amount_eur')})
"""

EPOCH_SECONDS_SQL = f"""
SELECT transaction_id, CAST(floor(epoch(transaction_timestamp)) AS BIGINT) AS event_epoch
FROM ({SILVER_SQL}) s
"""

LATE_ARRIVAL_SQL = f"""
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date,
  count(*) AS rows,
  count(*) FILTER (WHERE lag > 86400) AS late_rows,
  max(lag) AS max_lag_seconds,
  min(transaction_timestamp) AS earliest_time
FROM (
  SELECT ingested_at, transaction_timestamp,
    CAST(floor((epoch_us(ingested_at) - epoch_us(transaction_timestamp)) / 1000000.0) AS BIGINT) AS lag
  FROM ({SILVER_SQL}) s
) x
GROUP BY 1
"""
