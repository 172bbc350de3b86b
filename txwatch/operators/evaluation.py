"""Flags against planted labels: confusion counts, precision and recall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.operators.ranking import above_cutoff, above_quantile, with_running_sum

NORMAL = "NORMAL"


def actual_anomaly(label: str = "generated_scenario", normal: str = NORMAL) -> Column:
    """1 unless the label is the normal one; a missing label counts as 1."""
    return F.when(F.col(label).eqNullSafe(F.lit(normal)), F.lit(0)).otherwise(F.lit(1)).cast("long")


def binary_labels(scored: DataFrame, label: str = "generated_scenario", flag: str = "model_outlier_flag") -> DataFrame:
    return scored.select(
        "transaction_id", label, actual_anomaly(label).alias("actual_anomaly"),
        F.col(flag).cast("long").alias("predicted_anomaly"),
    )


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """tp, fp, fn, tn as aggregate expressions."""
    return [
        F.count_if((actual == 1) & (predicted == 1)).cast("long").alias("tp"),
        F.count_if((actual == 0) & (predicted == 1)).cast("long").alias("fp"),
        F.count_if((actual == 1) & (predicted == 0)).cast("long").alias("fn"),
        F.count_if((actual == 0) & (predicted == 0)).cast("long").alias("tn"),
    ]


def confusion_matrix(labelled: DataFrame) -> DataFrame:
    return labelled.agg(*confusion_counts(F.col("actual_anomaly"), F.col("predicted_anomaly")))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def precision(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return ratio(tp, tp + fn)


def precision_recall(confusion: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion.select("tp", "fp", "fn", "tn", precision(tp, fp).alias("precision"), recall(tp, fn).alias("recall"))


def threshold_settings(ranked: DataFrame, settings: list[tuple[str, Column]]) -> DataFrame:
    """Alerts and confusion counts per named flag expression, in one pass.

    The flags are built as an array of (setting, flag) structs and exploded,
    so every setting is evaluated over the same scan with one grouping.
    """
    actual = actual_anomaly()
    structs = F.array(*[F.struct(F.lit(name).alias("setting"), flag.alias("flag")) for name, flag in settings])
    per_row = ranked.select(actual.alias("_actual"), F.explode(structs).alias("_s")).select(
        "_actual", "_s.setting", "_s.flag"
    )
    counts = per_row.groupBy("setting").agg(
        F.count_if(F.col("flag") == 1).cast("long").alias("alerts"),
        *confusion_counts(F.col("_actual"), F.col("flag")),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns({"precision": precision(tp, fp), "recall": recall(tp, fn)})


def contamination_flag(contamination: float) -> Column:
    return above_quantile(F.col("below"), F.col("n"), contamination)


def cutoff_flag(cutoff: float, score: str = "anomaly_score_raw") -> Column:
    return above_cutoff(F.col(score), cutoff)


def ranking_quality(scored: DataFrame, score: str = "anomaly_score_raw", actual: str = "actual_anomaly") -> DataFrame:
    """One row: ``tested`` rows, ``anomalies`` among them, and ``roc_auc``.

    ``roc_auc`` is the share of all pairs of an anomaly and a normal row in
    which the anomaly scores higher, equal scores counting half; null if there
    is no such pair.  The pairs are counted per distinct score, in whole numbers.
    """
    counts = scored.groupBy(score).agg(F.sum(actual).alias("_anomalies"), F.sum(1 - F.col(actual)).alias("_normal"))
    upto = with_running_sum(counts, "_normal", [F.col(score)], "_upto")
    whole = "decimal(19,0)"
    halves = F.sum(F.col("_anomalies").cast(whole) * (2 * F.col("_upto") - F.col("_normal")).cast(whole))
    totals = upto.agg(halves.alias("halves"), F.coalesce(F.sum("_anomalies"), F.lit(0)).alias("anomalies"),
                      F.coalesce(F.sum("_normal"), F.lit(0)).alias("normal"))
    pairs = F.col("anomalies").cast("double") * F.col("normal")
    return totals.select((F.col("anomalies") + F.col("normal")).alias("tested"), "anomalies",
                         F.when(pairs > 0, F.col("halves").cast("double") / 2 / pairs).alias("roc_auc"))


def cutoff_outcomes(investigated: DataFrame, runs: int, risk: str = "ml_risk_score") -> DataFrame:
    """What each risk cut-off would have cost in alerts and caught in anomalies.

    ``investigated`` has one row per alert with its risk and ``actual_anomaly``;
    ``runs`` is the number of scoring runs that the alerts come from.  One row
    per distinct risk.
    """
    counts = investigated.groupBy(F.col(risk).alias("cutoff")).agg(
        F.count(F.lit(1)).alias("_alerts"), F.sum("actual_anomaly").alias("_confirmed"))
    highest_first = [F.col("cutoff").desc()]
    summed = with_running_sum(with_running_sum(counts, "_alerts", highest_first, "alerts"), "_confirmed", highest_first, "confirmed")
    total = counts.agg(F.sum("_confirmed").alias("_all"))  # one row
    return summed.join(F.broadcast(total)).select(
        "cutoff", "alerts", (F.col("alerts") / F.lit(runs)).alias("alerts_per_run"), "confirmed",
        ratio(F.col("confirmed"), F.col("alerts")).alias("precision"), ratio(F.col("confirmed"), F.col("_all")).alias("recall"))
