"""Histories that are short enough for one task to go through at once.

Rows are dealt to tasks by customer and sorted by time.  Each task takes some
ten thousands of rows at a time, always whole customers, and finds the counts,
places and medians of all of them together with NumPy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from txwatch.operators.running_median import EXACT_ROWS, SEGMENTS_PER_E_FOLD, nth_smallest

HOUR = 3600
DAY = 86400

ROWS_AT_ONCE = 50_000

HISTORY = (
    StructField("customer_transaction_sequence", LongType()),
    StructField("customer_country_sequence", LongType()),
    StructField("historical_transaction_count", LongType()),
    StructField("transaction_count_1h", LongType()),
    StructField("transaction_count_24h", LongType()),
    StructField("distinct_countries_24h", IntegerType()),
    StructField("historical_median_amount", DoubleType()),
)


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """A whole number for each distinct text, -1 for null."""
    return column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def _firsts(changes: np.ndarray) -> np.ndarray:
    """For each row, where its run of rows without a change begins."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def _changes(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def whole_customers(batches: Iterable[pa.RecordBatch], customer: str, size: int = ROWS_AT_ONCE) -> Iterator[pa.Table]:
    """The rows, sorted by customer, in tables of about ``size`` rows that part no customer."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= size:
            table = pa.Table.from_batches(held)
            last = int(np.flatnonzero(_changes(_codes(table[customer])))[-1])
            if last:
                yield table.slice(0, last)
            held, rows = table.slice(last).to_batches(), rows - last
    if rows:
        yield pa.Table.from_batches(held)


def earlier_medians(first: np.ndarray, amounts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower median of the known amounts from ``first`` up to each row, itself left out, and whether there is one.

    From ``EXACT_ROWS`` earlier rows on, the rows of a segment share the median before it.
    """
    place = np.arange(len(first))
    prior = place - first
    segment = np.floor(np.log(np.maximum(prior, EXACT_ROWS) / EXACT_ROWS) * SEGMENTS_PER_E_FOLD)
    ends = np.where(prior < EXACT_ROWS, place, _firsts(_changes(segment) | (prior <= EXACT_ROWS)))
    values, codes = np.unique(amounts, return_inverse=True)
    upto = np.concatenate([[0], np.cumsum(known)])
    count = upto[ends] - upto[first]
    # Unknown amounts come last, so no median falls on them.
    codes = np.where(known, codes, len(values)).astype(np.int64)
    asked = np.flatnonzero(count)
    medians = np.zeros(len(first))
    if len(asked):
        medians[asked] = values[nth_smallest(codes, ends[asked], (count[asked] + 1) // 2, first[asked])]
    return medians, count > 0


def history_columns(customer: np.ndarray, country: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """The columns of ``HISTORY`` but the median, for rows in order of customer and time; country -1 is null."""
    place = np.arange(len(customer))
    changes = _changes(customer)
    sequence = place - _firsts(changes) + 1
    # One clock for all customers, with more than a day between them.
    clock = (np.cumsum(changes) - 1) * (second.max() - second.min() + DAY + 2) + second - second.min()
    upto = np.searchsorted(clock, clock, "right")
    hour, day = (upto - np.searchsorted(clock, clock - seconds) for seconds in (HOUR, DAY))
    # The same rows by customer and country.
    order = np.lexsort((place, country, customer))
    new = _changes(customer[order]) | _changes(country[order])
    country_sequence = np.empty_like(sequence)
    country_sequence[order] = place - _firsts(new) + 1
    # A day's countries are the stretches begun so far without those that ended before it.
    times = clock[order]
    begins = new | np.concatenate([[True], times[1:] - times[:-1] > DAY])
    ends = np.concatenate([begins[1:], [True]])
    present = country[order] >= 0
    begun, ended = (np.sort(times[edge & present]) for edge in (begins, ends))
    countries = np.searchsorted(begun, clock, "right") - np.searchsorted(ended, clock - DAY)
    return [sequence, country_sequence, sequence - 1, hour, day, countries]


def _with_history_columns(table: pa.Table, columns: list[np.ndarray], medians: np.ndarray, found: np.ndarray) -> pa.Table:
    for field, values in zip(HISTORY, columns):
        table = table.append_column(field.name, pa.array(values, pa.int32() if field.dataType == IntegerType() else pa.int64()))
    return table.append_column(HISTORY[-1].name, pa.array(medians, pa.float64(), mask=~found))


def _dealt(df: DataFrame, tasks: int, customer: str, order: list) -> DataFrame:
    for name in (__name__, nth_smallest.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[name])  # executors need not have the package
    # Hashes first: ids often begin alike, which makes them slow to compare.
    return df.repartition(tasks, customer).sortWithinPartitions(F.xxhash64(customer), customer, *order)


def with_whole_history(df: DataFrame, tasks: int, customer: str, order: list, second: str, country: str, amount: str) -> DataFrame:
    """Add the columns of ``HISTORY``; each customer's rows must fit one task.

    ``order`` sorts a customer's rows and ``second`` is the time in whole seconds.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_customers(batches, customer):
            customers = _codes(table[customer])
            columns = history_columns(customers, _codes(table[country]), table[second].to_numpy())
            medians, found = earlier_medians(_firsts(_changes(customers)), table[amount].to_numpy(),
                                             table[amount].is_valid().to_numpy())
            yield from _with_history_columns(table, columns, medians, found).to_batches()

    return _dealt(df, tasks, customer, order).mapInArrow(add, StructType([*df.schema.fields, *HISTORY]))


def histories_by_run(customer: np.ndarray, country: np.ndarray, second: np.ndarray, amounts: np.ndarray, seen: np.ndarray,
                     runs: int, min_history: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Places of rows, the first and last run that saw them so, and the columns of ``HISTORY`` then.

    A run sees the rows whose ``seen`` is at most its number.  A row comes again
    only after a run in which its features may have changed: those depend on the
    medians and counts, but on the row's own place only near its start.
    """
    since, held, telling = np.full(len(seen), -1), np.zeros((len(seen), len(HISTORY) + 1)), np.zeros((len(seen), 6))
    for run in np.unique(seen):
        rows = np.flatnonzero(np.isin(customer, customer[seen == run]) & (seen <= run))
        columns = history_columns(customer[rows], country[rows], second[rows])
        medians, found = earlier_medians(_firsts(_changes(customer[rows])), amounts[rows], np.ones(len(rows), bool))
        sequence, country_sequence, _, hour, day, countries = columns
        tells = np.column_stack([np.minimum(sequence, min_history + 1), country_sequence == 1, hour, day, countries, medians])
        new = (tells != telling[rows]).any(axis=1) | (since[rows] < 0)
        changed = rows[new]
        ended = changed[since[changed] >= 0]
        yield ended, since[ended], np.full(len(ended), run - 1), held[ended]
        since[changed], telling[changed] = run, tells[new]
        held[changed] = np.column_stack([*columns, medians, found])[new]
    yield np.arange(len(seen)), since, np.full(len(seen), runs - 1), held


def with_history_by_run(df: DataFrame, tasks: int, customer: str, order: list, second: str, country: str, amount: str,
                        seen: str, runs: int, min_history: int) -> DataFrame:
    """Add the columns of ``HISTORY`` as each of the ``runs`` saw them, with the ``first_run`` and ``last_run`` that did.

    Runs are numbered from 0, and ``seen`` is the first that saw a row.  Each
    customer's rows must fit one task.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_customers(batches, customer):
            arrays = _codes(table[customer]), _codes(table[country]), *(table[c].to_numpy() for c in (second, amount, seen))
            for places, first, last, held in histories_by_run(*arrays, runs, min_history):
                part = table.take(pa.array(places))
                for name, values in (("first_run", first), ("last_run", last)):
                    part = part.append_column(name, pa.array(values, pa.int32()))
                columns = [held[:, i].astype(np.int64) for i in range(len(HISTORY) - 1)]
                yield from _with_history_columns(part, columns, held[:, -2], held[:, -1] > 0).to_batches()

    spans = [StructField(name, IntegerType()) for name in ("first_run", "last_run")]
    return _dealt(df, tasks, customer, order).mapInArrow(add, StructType([*df.schema.fields, *spans, *HISTORY]))
