"""Past analyst queues, rebuilt as another model would have published them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.operators import alerts
from txwatch.operators.features import BUSY_ROWS, features_by_run
from txwatch.operators.forest import score_with_forest
from txwatch.operators.ranking import above_quantile, percentile_risk, with_group_ranks, with_running_sum
from txwatch.plans.model import saved_forest
from txwatch.plans.silver import silver
from txwatch.sources.tables import TableStore, cut_lineage, load_input

RUN = "scored_at"


# Steps of the score, from 0 to 1, by which the rows near the top are found.
SCORE_STEPS = 10_000


def scores_as_of(silver: DataFrame, runs: DataFrame, nodes: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """``scored_at, transaction_id, anomaly_score_raw`` of what each run could see.

    ``runs`` has one ``scored_at`` per run.  A run sees the silver rows loaded
    before it; since the copy loaded first is kept, these are silver as it was
    then.  A score is stored once for all the runs in a row that found the same
    features; only a reader of the result gets a row for each run.
    """
    # One short value per scoring run.
    times = [time for (time,) in runs.select(F.unix_micros(RUN).alias("t")).distinct().orderBy("t").collect()]
    passed = F.size(F.filter(F.lit(times).cast("array<bigint>"), lambda t: t <= F.unix_micros("ingested_at")))
    features = features_by_run(silver.withColumn("_seen", passed), "_seen", len(times), busy_rows)
    scores = TableStore.fresh(silver.sparkSession, "backfill").refresh(
        score_with_forest(features, nodes, keep=("first_run", "last_run")), "scores_by_run")
    run = F.explode(F.sequence("first_run", "last_run"))
    return scores.select(run.alias("run"), "transaction_id", alerts.SCORE).select(
        F.timestamp_micros(F.get(F.lit(times).cast("array<bigint>"), "run")).alias(RUN), "transaction_id", alerts.SCORE)


def _near_the_top(scores: DataFrame, contamination: float) -> DataFrame:
    """The rows of each run that can be flagged, with the run's size and its number of rows left out, all lower."""
    step = F.floor(F.col(alerts.SCORE) * SCORE_STEPS)
    counts = scores.groupBy(RUN, step.alias("_step")).agg(F.count(F.lit(1)).alias("_rows"))
    # At most one row for each run and step.
    upto = F.sum("_rows").over(Window.partitionBy(RUN).orderBy("_step"))
    counts = counts.select(RUN, "_step", "_rows", upto.alias("_upto"), F.sum("_rows").over(Window.partitionBy(RUN)).alias("_n"))
    reached = counts.filter(above_quantile(F.col("_upto") - 1, F.col("_n"), contamination) == 1)
    starts = reached.groupBy(RUN).agg(F.min("_step").alias("_from"), F.min(F.col("_upto") - F.col("_rows")).alias("_lower"), F.max("_n").alias("_n"))
    return scores.join(F.broadcast(starts), RUN).filter(step >= F.col("_from")).drop("_from")


def queues_of_runs(scores: DataFrame, contamination: float = alerts.CONTAMINATION) -> DataFrame:
    """The ranked queue of every run: risk, flags and ranks each within the run."""
    ranked = with_group_ranks(cut_lineage(_near_the_top(scores, contamination)), RUN, alerts.SCORE)
    below, n = F.col("below") + F.col("_lower"), F.col("_n")
    flagged = ranked.filter(above_quantile(below, n, contamination) == 1).select(
        RUN, "transaction_id", alerts.SCORE, percentile_risk(below, F.col("ties"), n).alias(alerts.RISK), F.lit(1).alias("_one"))
    # Risk never falls as the raw score rises, so the raw score gives the order.
    placed = with_running_sum(flagged, "_one", [F.col(alerts.SCORE).desc(), F.col("transaction_id").asc()], alerts.RANK, RUN)
    return placed.select(RUN, F.col(alerts.RANK).cast("int"), "transaction_id", alerts.RISK, alerts.SCORE)


def backfill_queue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past queue as the saved forest would have published it, and which of its alerts analysts really had."""
    history = load_input(spark, data_dir, "queue_history").select(RUN, "transaction_id").distinct()
    runs = history.select(RUN).distinct()  # one short row per scoring run
    queues = queues_of_runs(scores_as_of(silver(spark, data_dir), runs, saved_forest(spark, data_dir)))
    had = history.withColumn("_had", F.lit(1))
    return queues.join(had, [RUN, "transaction_id"], "left").select(
        *queues.columns, F.coalesce("_had", F.lit(0)).alias("was_queued"))
