"""Exact ranks of values over a whole table, without a single-partition window.

Global ranking written as ``Window.orderBy(...)`` without a partition moves
every row into one task.  Here the table is first reduced to one row per
distinct value (a partial aggregation, so heavily tied values cost nothing),
the distinct values are cut into equal-depth buckets at approximate
quantiles, and a prefix sum over the bucket totals gives each bucket its
offset.  Only the few-hundred-row bucket table is ever in one task; each
bucket's rows are ranked by a window partitioned by bucket.

From ``below`` (rows with a strictly smaller value), ``ties`` (rows with the
same value, itself included) and ``n`` follow the percentile risk score and the
contamination cut-off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.sources.tables import cut_lineage

# Buckets per shuffle partition; the bucket count follows the cluster's
# configured parallelism so a bucket stays a task-sized piece of work.
BUCKETS_PER_PARTITION = 4
MIN_BUCKETS = 64
SPLIT_RELATIVE_ERROR = 1e-4


def _bucket_count(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKETS, BUCKETS_PER_PARTITION * partitions)


def _quantiles(df: DataFrame, value: str, probs: list[float], relative_error: float) -> list[float]:
    """Approximate quantiles of a column from one aggregation job (partial
    aggregation on every task, a small merge on the driver)."""
    accuracy = int(round(1 / relative_error))
    row = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("q")).first()
    return [float(x) for x in (row["q"] or [])]


def _splits(df: DataFrame, value: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    points = _quantiles(df, value, probs, SPLIT_RELATIVE_ERROR)
    inner = sorted({p for p in points if p == p and p not in (float("inf"), float("-inf"))})
    return [float("-inf"), *inner, float("inf")]


def value_ranks(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """One row per distinct ``value``: ``ties``, ``below`` and ``n`` (all bigint).

    Runs one small job to find the bucket edges; the rest is a lazy plan.
    """
    buckets = buckets or _bucket_count(df)
    distinct = df.groupBy(value).agg(F.count(F.lit(1)).alias("ties"))
    splits = _splits(df, value, buckets)
    if len(splits) == 2:  # no finite value to cut at: the table is empty or nearly so
        bucketed = distinct.withColumn("_bucket", F.lit(0.0))
    else:
        bucketed = (
            Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket", handleInvalid="keep")
            .transform(distinct.withColumn("_v", F.col(value).cast("double")))
            .drop("_v")
        )
    totals = bucketed.groupBy("_bucket").agg(F.sum("ties").alias("_bucket_rows"))
    # The bucket table has at most len(splits) rows, so ordering it in one
    # task and broadcasting it are both bounded.
    everything = Window.partitionBy()
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .select(
            value,
            "ties",
            (F.col("_offset") + F.coalesce(F.sum("ties").over(in_bucket), F.lit(0))).cast("long").alias("below"),
            F.col("n").cast("long").alias("n"),
        )
    )


def with_value_ranks(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """``df`` with ``below``, ``ties`` and ``n`` of its ``value`` column.

    The join is on the value; a value shared by very many rows is split
    across tasks by adaptive execution's skew-join handling.
    """
    return df.join(value_ranks(df, value, buckets), value)


def percentile_risk(below: Column, ties: Column, n: Column) -> Column:
    """100 x (below + (ties + 1) / 2) / n, rounded to 2 decimals, halves to even."""
    rank = below + (ties + F.lit(1)) / F.lit(2.0)
    x = rank / n * F.lit(100.0)
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def above_quantile(below: Column, n: Column, contamination: float) -> Column:
    """1 when the value exceeds the linearly interpolated (1 - c) quantile.

    For sorted values x0..x(n-1) and p = (n-1)(1-c), a value v is above the
    interpolated quantile exactly when more than p values lie strictly below
    it.  With 1 - c = K / D as a fraction of integers the test is
    below x D > (n - 1) x K, in exact integer arithmetic.
    """
    keep = Decimal(1) - Decimal(str(contamination))
    num, den = keep.as_integer_ratio()
    whole = "decimal(19,0)"
    left = below.cast(whole) * F.lit(Decimal(den)).cast(whole)
    right = (n - F.lit(1)).cast(whole) * F.lit(Decimal(num)).cast(whole)
    return F.when(left > right, F.lit(1)).otherwise(F.lit(0)).cast("long")


def above_cutoff(score: Column, cutoff: float) -> Column:
    """1 when the score is strictly above a fixed cut-off."""
    return F.when(score > F.lit(cutoff), F.lit(1)).otherwise(F.lit(0)).cast("long")


def approximate_percentile_risk(df: DataFrame, value: str, grid_size: int = 1000, relative_error: float = 1e-4) -> Column:
    """Risk score from a grid of approximate quantiles, with no shuffle of the rows.

    The grid (``grid_size`` values, found by one small job) is embedded in
    the expression; a row's risk is the mid-point between the share of grid
    values below it and the share at or below it.  The result never falls as
    the value rises, equal values get equal risk, and its error is about
    100 x (1 / grid_size + relative_error) points.
    """
    probs = [(i + 0.5) / grid_size for i in range(grid_size)]
    grid = _quantiles(df, value, probs, relative_error)
    arr = F.array(*[F.lit(float(g)) for g in grid])
    v = F.col(value).cast("double")
    lower = F.size(F.filter(arr, lambda g: g < v))
    upper = F.size(F.filter(arr, lambda g: g <= v))
    return F.round((lower + upper) / F.lit(2.0 * len(grid)) * F.lit(100.0), 4)


def with_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's 1-based position in ``order`` as an int column.

    Rows are dealt to tasks by ranges of the whole order, so even a score that
    most rows share is split, and every range starts where the one before it
    ended.  The dealt rows are checkpointed, which keeps the ranges the same
    for both uses.
    """
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    # One row per task, so ordering and broadcasting the totals are bounded.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = dealt.withColumn("_within", within).join(F.broadcast(starts), "_range")
    return placed.withColumn(name, (F.col("_start") + F.col("_within")).cast("int")).drop("_range", "_start", "_within")


def with_running_sum(df: DataFrame, value: str, order: list[Column], name: str, group: str | None = None) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over a row and all rows before it in ``order``.

    ``order`` must tell all rows apart and ``value`` is a count.  With ``group``,
    a column without nulls, each group has sums of its own.  Rows are dealt to
    tasks by ranges of the whole order, so a group of any size is shared.
    """
    order = [F.col(group), *order] if group else order
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    upto = (Window.unboundedPreceding, Window.currentRow)
    # One row per task, so ordering and broadcasting the totals are bounded.
    before = F.sum("_total").over(Window.orderBy("_range").rowsBetween(*upto)) - F.col("_total")
    starts = dealt.groupBy("_range").agg(F.sum(value).alias("_total")).select("_range", before.alias("_start"))
    within = dealt.withColumn("_within", F.sum(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(*upto)))
    summed = within.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + F.col("_within"))
    summed = summed.drop("_range", "_start", "_within")
    if not group:
        return summed
    earlier = summed.groupBy(group).agg(F.min(F.col(name) - F.col(value)).alias("_earlier"))
    return summed.join(earlier, group).withColumn(name, F.col(name) - F.col("_earlier")).drop("_earlier")


def with_group_ranks(df: DataFrame, group: str, value: str) -> DataFrame:
    """``df`` with ``below``, ``ties`` and ``n`` of its ``value`` column within each ``group``."""
    distinct = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("ties"))
    ranks = with_running_sum(distinct, "ties", [F.col(value)], "_upto", group)
    sizes = distinct.groupBy(group).agg(F.sum("ties").alias("n"))
    ranks = ranks.join(sizes, group).withColumn("below", F.col("_upto") - F.col("ties")).drop("_upto")
    return df.join(ranks, [group, value])
