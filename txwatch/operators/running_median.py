"""Median of a customer's earlier amounts, for histories of any length.

Up to ``EXACT_ROWS`` earlier rows, a growing window gives the median.  Later
rows are cut into segments, each a thousandth longer than all rows before it,
and share the median of the rows before their segment: its rank is at most
k / 2,000 + 1 off after k rows.

The medians before all segments are exact order statistics.  A long history is
dealt to tasks by ranges of its amounts.  Counts per segment and range tell in
which range each median lies and at which rank, and each range then looks up
its own medians.  So no task holds a busy customer's whole history.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.sources.tables import cut_lineage, tasks_for

EXACT_ROWS = 2000
SEGMENTS_PER_E_FOLD = 1000
# Spark's quantile summary is exact for about half as many rows as its accuracy.
_ACCURACY = 10_000


def nth_smallest(codes: np.ndarray, ends: np.ndarray, ranks: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """For each query, the ``rank``-th smallest (from 1) of ``codes[start:end]``; without ``starts``, of ``codes[:end]``.

    ``codes`` are integers from 0.  All queries descend together, from the
    highest bit to the lowest, through the codes parted by that bit (a wavelet
    matrix).
    """
    low, high, found = np.zeros_like(ends) if starts is None else starts, ends, np.zeros_like(ends)
    for bit in reversed(range(int(codes.max()).bit_length())):
        ones = (codes >> bit) & 1
        zeros = np.concatenate([[0], np.cumsum(1 - ones)])
        smaller = zeros[high] - zeros[low]
        up = ranks > smaller
        ranks = np.where(up, ranks - smaller, ranks)
        low = np.where(up, zeros[-1] + low - zeros[low], zeros[low])
        high = np.where(up, zeros[-1] + high - zeros[high], zeros[high])
        found |= up.astype(np.int64) << bit
        codes = np.concatenate([codes[ones == 0], codes[ones == 1]])
    return found


def _locate(counts: pd.DataFrame) -> pd.DataFrame:
    """The range, and the rank in it, of the median before each of a customer's segments."""
    table = counts.pivot(index="segment", columns="range", values="count").fillna(0).sort_index().sort_index(axis=1)
    before = np.cumsum(table.to_numpy(np.int64), axis=0)[:-1]
    upto = np.cumsum(before, axis=1)
    rank = (upto[:, -1] + 1) // 2
    at = (upto < rank[:, None]).sum(axis=1)
    rows = np.arange(len(at))
    return pd.DataFrame({"customer": counts["customer"].iloc[0], "segment": table.index[1:],
                         "range": table.columns.to_numpy()[at], "rank": rank - (upto - before)[rows, at]})


def _look_up(amounts: pd.DataFrame, medians: pd.DataFrame) -> pd.DataFrame:
    """The medians that lie in one range of a customer's amounts."""
    if medians.empty:
        return pd.DataFrame(columns=["customer", "segment", "median"])
    amounts = amounts.sort_values("segment")
    values, codes = np.unique(amounts["amount"].to_numpy(), return_inverse=True)
    ends = np.searchsorted(amounts["segment"].to_numpy(), medians["segment"].to_numpy())
    found = nth_smallest(codes, ends.astype(np.int64), medians["rank"].to_numpy())
    return medians[["customer", "segment"]].assign(median=values[found])


def _segment_medians(history: DataFrame, tasks: int) -> DataFrame:
    """``customer, segment, median`` of all rows before each segment of the long histories."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package
    busy = history.filter(F.col("prior") == EXACT_ROWS).select("customer")
    # Few customers have so many rows; joined by a shuffle, one task would sort all rows of the busiest.
    # A fixed number of tasks: adaptive execution would put a short table back into one.
    dealt = cut_lineage(
        history.join(F.broadcast(busy), "customer", "left_semi").repartitionByRange(tasks, "customer", "amount", "prior")
        .select("customer", "segment", "amount", F.spark_partition_id().alias("range")))
    located = dealt.groupBy("customer", "segment", "range").count().groupBy("customer").applyInPandas(
        _locate, "customer string, segment int, range int, rank long")
    return dealt.groupBy("customer", "range").cogroup(located.groupBy("customer", "range")).applyInPandas(
        _look_up, "customer string, segment int, median double")


def with_running_median(rows: DataFrame, customer: str, amount: str, prior: str, name: str) -> DataFrame:
    """Add ``name``: the lower median of the customer's earlier amounts, null on the first row.

    ``prior`` is the number of the customer's earlier rows.  The value is one of
    the earlier amounts; it is exact up to ``EXACT_ROWS`` earlier rows, and
    within k / 1,000 ranks of the median after k rows.  NaN counts as the largest.
    """
    k = F.col(prior)
    segment = F.when(k < EXACT_ROWS, -1).otherwise(F.floor(F.log(k / EXACT_ROWS) * SEGMENTS_PER_E_FOLD)).cast("int")
    rows = cut_lineage(rows.withColumn("_segment", segment))
    history = rows.select(F.col(customer).alias("customer"), F.col(prior).alias("prior"),
                          F.col(amount).alias("amount"), F.col("_segment").alias("segment"))
    tasks = tasks_for(rows.sparkSession, rows.count())
    no_busy_customer = rows.filter("_segment >= 0").isEmpty()
    medians = None if no_busy_customer else _segment_medians(history, tasks).select(
        F.col("customer").alias(customer), F.col("segment").alias("_segment"), F.col("median").alias(name))
    earlier = Window.partitionBy(customer).orderBy(prior).rowsBetween(Window.unboundedPreceding, -1)
    # The quantile summary cannot order NaN, so NaN stands as infinity meanwhile, and infinity as the largest number.
    infinity, largest, nan = (F.lit(x) for x in (float("inf"), sys.float_info.max, float("nan")))
    value = F.when(F.isnan(amount), infinity).when(F.col(amount) == infinity, largest).otherwise(F.col(amount))
    early = rows.filter("_segment < 0").repartition(tasks, customer).withColumn(name, F.percentile_approx(value, F.lit(0.5), F.lit(_ACCURACY)).over(earlier))
    early = early.withColumn(name, F.when(F.col(name) == infinity, nan).when(F.col(name) == largest, infinity)
                             .otherwise(F.col(name)))
    if no_busy_customer:
        return early.drop("_segment")
    late = rows.filter("_segment >= 0").repartition(tasks, customer, "_segment").join(medians, [customer, "_segment"], "left")
    return early.unionByName(late).drop("_segment")
