"""Row counts, previews and per-feature profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_COLUMNS
from txwatch.sources.tables import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows; with an order, the first ``n`` in it (a top-k, not a sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def row_counts(df: DataFrame, flag: str | None = None) -> DataFrame:
    """Total rows and, with a flag column, rows where it is 1."""
    flagged = F.count_if(F.col(flag) == 1) if flag else F.lit(0)
    return df.agg(F.count(F.lit(1)).alias("rows"), flagged.cast("long").alias("flagged"))


def _long(df: DataFrame, cols) -> DataFrame:
    """One (feature, value) row per row and feature column."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "feature", "value"
    )


def null_counts(df: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Per feature: rows that are null or NaN, and rows that are infinite."""
    values = _long(df, cols)
    return values.groupBy("feature").agg(
        F.count_if(F.col("value").isNull() | F.isnan("value")).cast("long").alias("missing"),
        F.count_if(F.abs("value") == F.lit(float("inf"))).cast("long").alias("nonfinite"),
    )


def feature_stats(matrix: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Per feature: count, mean, sample deviation, min, exact quartiles, max.

    The matrix is checkpointed first, because it is read twice.
    """
    matrix = cut_lineage(matrix.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    basic = _long(matrix, cols).groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = quartiles_by_group(matrix.withColumn("_all", F.lit(0)), "_all", cols)
    return basic.join(quartiles.drop("mean"), "feature", "left").select(
        "feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def approx_quantiles(matrix: DataFrame, cols=FEATURE_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Per feature: exact count and approximate quartiles, each an actual
    value whose rank is within count / accuracy of the target rank."""
    values = _long(matrix, cols)
    q = values.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
    )
    return q.select("feature", "count", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUARTILES)])


def means_by_label(matrix: DataFrame, label: str = "generated_scenario", cols=FEATURE_COLUMNS) -> DataFrame:
    """Rows and mean of each feature per label value (null is its own group)."""
    return matrix.groupBy(label).agg(
        F.count(F.lit(1)).alias("transactions"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]
    )


def label_distribution(df: DataFrame, label: str = "generated_scenario") -> DataFrame:
    """Rows per label value, ordered by label with null first."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("transactions")).orderBy(F.col(label).asc_nulls_first())


def quartiles_by_group(matrix: DataFrame, group: str, cols=FEATURE_COLUMNS) -> DataFrame:
    """Rows, mean and exact interpolated quartiles of each feature per group.

    Equal values are counted before the shuffle.  A group's distinct values are
    dealt to tasks by ranges, so that no task holds a whole group.
    """
    values = matrix.select(group, *cols).unpivot([group], list(cols), "feature", "value")
    keys = [group, "feature"]
    counted = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("ties"))
    dealt = cut_lineage(counted.repartitionByRange(*keys, "value").withColumn("_range", F.spark_partition_id()))
    totals = dealt.groupBy(*keys, "_range").agg(
        F.sum("ties").alias("_rows"), F.sum(F.col("ties") * F.col("value")).alias("_sum"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
                           F.sum("_rows").over(whole).alias("n"), F.sum("_sum").over(whole).alias("_total"))
    upto = F.sum("ties").over(Window.partitionBy(*keys, "_range").orderBy("value"))
    ranked = dealt.withColumn("_upto", upto).join(starts, [*keys, "_range"]).withColumn("_upto", F.col("_start") + F.col("_upto"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("ties") <= rank) & (rank < F.col("_upto")), F.col("value")))

    aggs, quartiles = [], []
    for q in QUARTILES:
        name, place = f"p{int(q * 100)}", (F.col("n") - 1) * F.lit(q)
        low = F.floor(place)
        aggs += [at(low).alias(f"{name}_low"), at(F.least(low + 1, F.col("n") - 1)).alias(f"{name}_high"),
                 F.max(place - low).alias(f"{name}_part")]
        quartiles.append((F.col(f"{name}_low") + F.col(f"{name}_part") * (F.col(f"{name}_high") - F.col(f"{name}_low"))).alias(name))
    return ranked.groupBy(*keys).agg(F.max("n").alias("transactions"), F.max("_total").alias("_total"), *aggs).select(
        *keys, "transactions", (F.col("_total") / F.col("transactions")).alias("mean"), *quartiles)
