"""Alerts over time: cases of alerts that follow each other, and stays in the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.parsing import epoch_seconds

CASE_GAP = 3600


def alert_cases(queue: DataFrame, gap: int = CASE_GAP) -> DataFrame:
    """One row per case: a customer's alerts with at most ``gap`` whole seconds from each to the next."""
    # Sessions that touch are merged, so an alert at exactly the gap still joins.
    session = F.session_window(F.timestamp_seconds(epoch_seconds("transaction_timestamp")), f"{gap} seconds")
    return queue.groupBy("customer_id", session).agg(
        F.min("transaction_timestamp").alias("first_alert_at"),
        F.max("transaction_timestamp").alias("last_alert_at"),
        F.count(F.lit(1)).alias("alerts"),
        F.sum("amount_eur").alias("alerted_amount"),
        F.max("ml_risk_score").alias("max_risk"),
        F.min("analyst_queue_rank").alias("best_rank"),
    ).drop("session_window")


def queue_stays(history: DataFrame) -> DataFrame:
    """One row per stay: the consecutive scoring runs whose queue holds a transaction."""
    rows = history.groupBy("transaction_id", "scored_at").agg(F.max("ml_risk_score").alias("risk"))
    # One row per scoring run, so numbering them in one task is bounded.
    in_order = Window.orderBy("scored_at")
    runs = history.select("scored_at").distinct().select(
        "scored_at", F.row_number().over(in_order).alias("run"), F.lead("scored_at").over(in_order).alias("next_run"),
        F.max("scored_at").over(Window.partitionBy()).alias("latest"))
    place = F.row_number().over(Window.partitionBy("transaction_id").orderBy("run"))
    stays = rows.join(runs, "scored_at").withColumn("stay", F.col("run") - place).groupBy("transaction_id", "stay").agg(
        F.min("scored_at").alias("entered_at"),
        F.max_by("next_run", "run").alias("left_at"),
        F.count(F.lit(1)).alias("runs"),
        F.max("risk").alias("max_risk"),
        F.max("latest").alias("latest"),
    )
    waited = F.unix_micros(F.coalesce("left_at", "latest")) - F.unix_micros("entered_at")
    return stays.select("transaction_id", "entered_at", "left_at", "runs",
                        F.floor(waited / 1_000_000).alias("waited_seconds"), "max_risk")
