"""Why a transaction was flagged: what each feature adds to its anomaly score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_COLUMNS
from txwatch.operators.forest import score_with_forest

#: Feature values of a customer's first transaction.
FIRST_TRANSACTION = dict(zip(FEATURE_COLUMNS, (1.0, 1.0, 1.0, 0.0, 1.0)))


def feature_effects(alerts: DataFrame, nodes: DataFrame, usual: dict[str, float] = FIRST_TRANSACTION) -> DataFrame:
    """Per alert, the score minus the score with one feature at its usual value, for each feature.

    ``alerts`` has ``transaction_id``, the features and ``anomaly_score_raw``.
    ``main_feature`` has the largest effect; null when no effect is above 0.
    """
    def variant(changed: str) -> list:
        return [F.lit(usual[c]).alias(c) if c == changed else F.col(c).cast("double").alias(c) for c in usual]

    variants = F.array(*(F.struct(F.concat(F.lit(f"{i}:"), "transaction_id").alias("variant"), *variant(c))
                         for i, c in enumerate(usual)))
    scores = score_with_forest(alerts.select(F.inline(variants)), nodes, list(usual), "variant")
    number, tx = F.substring_index("transaction_id", ":", 1), F.expr("substring(transaction_id, 3)")
    without = scores.select(tx.alias("transaction_id"), number.cast("int").alias("feature"), "anomaly_score_raw").groupBy(
        "transaction_id").agg(*(F.max(F.when(F.col("feature") == i, F.col("anomaly_score_raw"))).alias(f"_{i}")
                                for i in range(len(usual))))
    effects = alerts.select("transaction_id", "anomaly_score_raw").join(without, "transaction_id").select(
        "transaction_id", "anomaly_score_raw",
        *((F.col("anomaly_score_raw") - F.col(f"_{i}")).alias(f"{c}_effect") for i, c in enumerate(usual)))
    largest = F.greatest(*(f"{c}_effect" for c in usual))
    main = F.coalesce(*(F.when((F.col(f"{c}_effect") == largest) & (largest > 0), F.lit(c)) for c in usual))
    return effects.withColumn("main_feature", main)
