"""Dashboard queries over the published analyst queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def queue_kpis(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count(F.lit(1)).alias("flagged_transactions"),
        F.max("ml_risk_score").alias("max_risk_score"),
        F.avg("ml_risk_score").alias("avg_risk_score"),
    )


def filter_queue(gold: DataFrame, countries=None, transaction_types=None, is_new_country=None,
                 customers=None) -> DataFrame:
    """Queue rows matching every given filter (exact text); stored ranks kept.

    A list filter never matches a null value.
    """
    cond = F.lit(True)
    if countries is not None:
        cond = cond & F.coalesce(F.col("country").isin(list(countries)), F.lit(False))
    if transaction_types is not None:
        cond = cond & F.coalesce(F.col("transaction_type").isin(list(transaction_types)), F.lit(False))
    if is_new_country is not None:
        cond = cond & F.coalesce(F.col("is_new_country") == F.lit(int(is_new_country)), F.lit(False))
    if customers is not None:
        cond = cond & F.coalesce(F.col("customer_id").isin(list(customers)), F.lit(False))
    return gold.filter(cond)


def alerts_by(gold: DataFrame, column: str) -> DataFrame:
    return gold.groupBy(column).agg(F.count(F.lit(1)).alias("alerts"))


def amount_vs_risk(gold: DataFrame) -> DataFrame:
    return gold.select("transaction_id", "amount_eur", "ml_risk_score")


def queue_listing(gold: DataFrame) -> DataFrame:
    return gold.select(
        "analyst_queue_rank", "transaction_id", "customer_id", "ml_risk_score", "amount_eur", "amount_deviation_ratio"
    ).orderBy("analyst_queue_rank")


def customer_alert_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("ml_risk_score").alias("max_risk"),
        F.sum("amount_eur").alias("alerted_amount"),
        F.min("analyst_queue_rank").alias("best_rank"),
        F.count_distinct("country").alias("countries"),
    )


def daily_alert_counts(scored: DataFrame, day) -> DataFrame:
    """Scored rows and alerts per transaction day; ``day`` is a date column."""
    return (
        scored.groupBy(day.alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("model_outlier_flag") == 1).cast("long").alias("alerts"))
        .withColumn("alert_rate", F.col("alerts") / F.col("scored"))
    )
