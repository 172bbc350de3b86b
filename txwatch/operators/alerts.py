"""Scores to alerts: the scored set, risk and flags, the ranked analyst queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, GOLD_COLUMNS
from txwatch.operators.ranking import above_quantile, percentile_risk, with_positions, with_value_ranks

SCORE = "anomaly_score_raw"
RISK = "ml_risk_score"
FLAG = "model_outlier_flag"
RANK = "analyst_queue_rank"
CONTAMINATION = 0.03
DEFAULT_VERSION = "iforest-300t-v1"


def scores_of_version(model_scores: DataFrame, version: str = DEFAULT_VERSION) -> DataFrame:
    """One (transaction_id, anomaly_score_raw) per transaction of a scoring run.

    Retried writes repeat whole rows; they are removed by a partial
    aggregation on (version, id) before any shuffle.
    """
    run = model_scores.filter(F.col("model_version") == version)
    return run.dropDuplicates(["model_version", "transaction_id"]).select("transaction_id", SCORE)


def scored_set(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Feature rows that have a score, with that score (inner join on the id)."""
    return features.join(scores, "transaction_id")


def with_risk_and_flag(scored: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Add ``ml_risk_score`` (percentile with average ranks) and the
    contamination flag."""
    ranked = with_value_ranks(scored, SCORE)
    return ranked.withColumns(
        {
            RISK: percentile_risk(F.col("below"), F.col("ties"), F.col("n")),
            FLAG: above_quantile(F.col("below"), F.col("n"), contamination),
        }
    )


def review_rows(ranked: DataFrame) -> DataFrame:
    """Scores, risk and flag beside the unsanitised features and the label."""
    return ranked.select("transaction_id", "generated_scenario", *FEATURE_COLUMNS, SCORE, RISK, FLAG)


def scored_transactions(ranked: DataFrame) -> DataFrame:
    """Transaction details with scores, risk and flag; the label is dropped."""
    cols = [c for c in FEATURE_TABLE_COLUMNS if c != "generated_scenario"]
    return ranked.select(*cols, SCORE, RISK, FLAG)


def filter_outliers(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col(FLAG) == 1)


def with_queue_rank(outliers: DataFrame) -> DataFrame:
    """``analyst_queue_rank`` 1..k by risk, then raw score (both descending),
    then id.  Risk never falls as the raw score rises, so this is the raw
    score order."""
    return with_positions(outliers, [F.col(SCORE).desc(), F.col("transaction_id").asc()], RANK)


def analyst_queue(ranked: DataFrame, scored_at: dt.datetime | None = None) -> DataFrame:
    """The gold queue: flagged rows, ranked, with one scoring time for the run."""
    when = scored_at or dt.datetime.now(dt.timezone.utc)
    queue = with_queue_rank(filter_outliers(ranked))
    return queue.withColumn("scored_at", F.lit(when).cast("timestamp")).select(*GOLD_COLUMNS)
