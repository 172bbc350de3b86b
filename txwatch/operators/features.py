"""Per-customer behaviour features over the silver table.

A customer's history is their rows ordered by transaction time, then by
transaction id as text.  Up to ``BUSY_ROWS`` rows, one task goes through it at
once (:mod:`txwatch.operators.whole_history`).

The histories of busier customers are shared among tasks.  Rows are first
counted per customer, second and country, and all windows run over these counts.
So a task's work depends on the seconds of a customer's day, never on how many
rows fall into it, and each row only meets the rows of its own second:

* The trailing 1-hour and 24-hour features of a second see its day and the day
  before it.
* A row's position in the history is its position within its second plus the
  rows of earlier seconds.
* The median of earlier amounts is found by ranges of the amounts.

The trailing features never use a sliding frame, whose cost in Spark is rows x
frame size.  They are differences of *growing* frames (``UNBOUNDED PRECEDING``
to an offset), which Spark evaluates incrementally:

* rows in ``[s - W, s]`` = rows with second <= s minus rows with second <= s - W - 1;
* distinct countries in ``[s - W, s]`` = country runs started by s minus
  country runs that ended before s - W, where a run is a maximal stretch of
  one country's rows with gaps of at most W seconds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS
from txwatch.functions.parsing import epoch_seconds
from txwatch.operators.running_median import with_running_median
from txwatch.operators.whole_history import DAY, HOUR, with_history_by_run, with_whole_history
from txwatch.sources.tables import cut_lineage, tasks_for

CUSTOMER = "customer_id"
COUNTRY = "country"
TIME = "transaction_timestamp"
TX_ID = "transaction_id"
AMOUNT = "amount_eur"
EPOCH = "event_epoch"
PRIOR_COUNT = "historical_transaction_count"
PRIOR_MEDIAN = "historical_median_amount"
SEQUENCE = "customer_transaction_sequence"
COUNTRY_SEQUENCE = "customer_country_sequence"

# Longest history that is one task's work.
BUSY_ROWS = 100_000

# Earlier rows needed before an amount is compared with its history.
MIN_HISTORY = 3


def with_event_epoch(df: DataFrame) -> DataFrame:
    """Add ``event_epoch``: whole seconds of the transaction time, rounded down."""
    return df.withColumn(EPOCH, epoch_seconds(TIME))


def _day() -> Column:
    return F.floor(F.col(EPOCH) / DAY)


def with_prior_median(df: DataFrame) -> DataFrame:
    """Add the lower median of the customer's earlier amounts; needs the columns of :func:`with_history`."""
    return with_running_median(df, CUSTOMER, AMOUNT, PRIOR_COUNT, PRIOR_MEDIAN)


def amount_deviation_ratio(count: Column, median: Column, min_history: int = MIN_HISTORY) -> Column:
    """Amount over the median of earlier amounts, or 1.0 without enough history."""
    return F.when((count >= min_history) & (median > 0), F.col(AMOUNT) / median).otherwise(F.lit(1.0))


def is_new_country(sequence: Column, country_sequence: Column) -> Column:
    """1 when the row is not the customer's first and its country (null
    included) has not appeared earlier in their history."""
    return F.when((sequence > 1) & (country_sequence == 1), F.lit(1)).otherwise(F.lit(0))


def _seconds_upto(offset: int, *keys: str):
    """Counts of the customer's two days whose second is <= s + offset (offset <= 0)."""
    return Window.partitionBy(CUSTOMER, "_part", *keys).orderBy(EPOCH).rangeBetween(Window.unboundedPreceding, offset)


def _rows_upto(offset: int, *keys: str) -> Column:
    return F.coalesce(F.sum("_rows").over(_seconds_upto(offset, *keys)), F.lit(0))


def _country_run_edges(seconds: int) -> dict[str, Column]:
    w = Window.partitionBy(CUSTOMER, "_part", COUNTRY).orderBy(EPOCH)
    prev = F.lag(EPOCH).over(w)
    nxt = F.lead(EPOCH).over(w)
    present = F.col(COUNTRY).isNotNull()
    starts = present & (prev.isNull() | (F.col(EPOCH) > prev + seconds))
    ends = present & (nxt.isNull() | (nxt > F.col(EPOCH) + seconds))
    return {"_run_start": starts.cast("int"), "_run_end": ends.cast("int")}


def _distinct_countries(seconds: int) -> Column:
    """Distinct non-null countries in [s - seconds, s], from the edges of their runs."""
    ended = F.coalesce(F.sum("_run_end").over(_seconds_upto(-(seconds + 1))), F.lit(0))
    return (F.sum("_run_start").over(_seconds_upto(0)) - ended).cast("int")


def second_totals(df: DataFrame, tasks: int) -> DataFrame:
    """One row per customer and second: the trailing features, the customer's earlier rows, and those by country.

    Needs ``event_epoch``.  ``_earlier_by_country`` lists the countries of the
    second, null included, with the customer's rows there before it.  The seconds
    and then the days are dealt to ``tasks``.
    """
    seconds = df.repartition(tasks, CUSTOMER, EPOCH).groupBy(CUSTOMER, EPOCH, COUNTRY).agg(F.count(F.lit(1)).alias("_rows"))
    parts = seconds.withColumn("_part", F.explode(F.array(_day(), _day() + 1))).repartition(tasks, CUSTOMER, "_part")
    counted = parts.withColumns({
        "transaction_count_1h": _rows_upto(0) - _rows_upto(-(HOUR + 1)),
        "transaction_count_24h": _rows_upto(0) - _rows_upto(-(DAY + 1)),
        "_earlier": _rows_upto(-1),
        "_earlier_same": _rows_upto(-1, COUNTRY),
    }).withColumns(_country_run_edges(DAY)).withColumn("distinct_countries_24h", _distinct_countries(DAY))
    counted = counted.filter(F.col("_part") == _day())
    # Rows before the two days come from daily counts.
    days = seconds.groupBy(F.col(CUSTOMER).alias("_customer"), _day().alias("_on"), F.col(COUNTRY).alias("_country")).agg(F.sum("_rows").alias("_rows"))

    def before(*keys: str) -> Column:
        w = Window.partitionBy(*keys).orderBy("_on").rangeBetween(Window.unboundedPreceding, -2)
        return F.coalesce(F.sum("_rows").over(w), F.lit(0))

    same = F.struct("_country", before("_customer", "_country").alias("rows"))
    days = days.select("_customer", "_on", before("_customer").alias("_before"), same.alias("_same")).groupBy("_customer", "_on").agg(
        F.max("_before").alias("_before"), F.collect_list("_same").alias("_before_same"))
    before_same = F.filter("_before_same", lambda c: c["_country"].eqNullSafe(F.col(COUNTRY)))[0]["rows"]
    by_country = F.struct(COUNTRY, (before_same + F.col("_earlier_same")).alias("rows"))
    common = ("transaction_count_1h", "transaction_count_24h", "distinct_countries_24h")
    # The day is a key of the join and of the groups, so the rows stay where the windows had them.
    return counted.join(days, (F.col(CUSTOMER) == F.col("_customer")) & (F.col("_part") == F.col("_on"))).groupBy(CUSTOMER, "_part", EPOCH).agg(
        *(F.max(c).alias(c) for c in common), F.max(F.col("_before") + F.col("_earlier")).alias("_earlier"),
        F.collect_list(by_country).alias("_earlier_by_country")).drop("_part")


def with_history(df: DataFrame) -> DataFrame:
    """Add what a row's customer did before it.  Needs ``event_epoch``.

    The row's 1-based position in the customer's history and among their rows
    with the same country (null is a country), the number of earlier rows, the
    counts of the last hour and day, and the day's distinct countries.  Spark
    leaves out the windows of columns that the caller does not select.  The rows
    are stored first, because their number sets the number of tasks.
    """
    df = cut_lineage(df)
    tasks = tasks_for(df.sparkSession, df.count())

    def place(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(CUSTOMER, EPOCH, *keys).orderBy(TIME, F.col(TX_ID).cast("string")))

    placed = df.repartition(tasks, CUSTOMER, EPOCH).withColumns({"_place": place(), "_country_place": place(COUNTRY)})
    same = F.filter("_earlier_by_country", lambda c: c[COUNTRY].eqNullSafe(F.col(COUNTRY)))[0]["rows"]
    # Dealt by second again, so that a busy day is shared whichever side of the join is broadcast.
    totals = second_totals(df, 2 * tasks).repartition(tasks, CUSTOMER, EPOCH)
    return placed.join(totals, [CUSTOMER, EPOCH]).select(
        *df.columns,
        (F.col("_earlier") + F.col("_place")).alias(SEQUENCE),
        (same + F.col("_country_place")).alias(COUNTRY_SEQUENCE),
        (F.col("_earlier") + F.col("_place") - 1).alias(PRIOR_COUNT),
        "transaction_count_1h", "transaction_count_24h", "distinct_countries_24h",
    )


def parted_by_history(df: DataFrame, busy_rows: int = BUSY_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of customers with up to ``busy_rows`` rows, and those of busier ones, if there are any; ``df`` is stored."""
    sizes = df.groupBy(CUSTOMER).count()
    # Few customers are busy: each has more than ``busy_rows`` rows.
    busy = cut_lineage(sizes.filter(F.col("count") > busy_rows).select(CUSTOMER))
    if busy.isEmpty():
        return df, None
    short, shared = (df.join(F.broadcast(busy), CUSTOMER, how).select(df.columns) for how in ("left_anti", "left_semi"))
    return short, shared


def _in_order() -> list[Column]:
    return [F.col(TIME), F.col(TX_ID).cast("string")]


def with_history_and_median(df: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Add the columns of :func:`with_history` and the median of the customer's earlier amounts."""
    df = cut_lineage(df.dropna(subset=[CUSTOMER, EPOCH]))
    short, shared = parted_by_history(df, busy_rows)
    whole = with_whole_history(short, tasks_for(df.sparkSession, df.count()), CUSTOMER, _in_order(), EPOCH, COUNTRY, AMOUNT)
    return whole if shared is None else whole.unionByName(with_prior_median(with_history(shared)))


def _with_features(history: DataFrame) -> DataFrame:
    return history.withColumns({
        "amount_deviation_ratio": amount_deviation_ratio(F.col(PRIOR_COUNT), F.col(PRIOR_MEDIAN)),
        "is_new_country": is_new_country(F.col(SEQUENCE), F.col(COUNTRY_SEQUENCE))})


def features_by_run(silver: DataFrame, seen: str, runs: int, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """The five features as each of several runs saw them: ``transaction_id, first_run, last_run`` and the features.

    Runs are numbered from 0.  A run sees the rows whose ``seen`` is at most its
    number.  Runs that found the same features share a row, so there are far fewer rows
    than pairs of a run and a transaction.  Only busy customers have one history for each run.
    """
    rows = with_event_epoch(silver).select(TX_ID, CUSTOMER, TIME, EPOCH, COUNTRY, AMOUNT, F.col(seen).cast("int").alias("_seen"))
    rows = cut_lineage(rows.filter(F.col("_seen") < runs))
    short, shared = parted_by_history(rows, busy_rows)
    history = with_history_by_run(short, tasks_for(rows.sparkSession, rows.count()), CUSTOMER, _in_order(), EPOCH, COUNTRY, AMOUNT,
                                  "_seen", runs, MIN_HISTORY)
    columns = [TX_ID, "first_run", "last_run", *FEATURE_COLUMNS]
    found = _with_features(history).select(columns)
    if shared is None:
        return found
    # The run leads the customer's id, so that runs never share a history.
    each = shared.withColumn("first_run", F.explode(F.sequence("_seen", F.lit(runs - 1)))).withColumn("last_run", F.col("first_run"))
    each = each.withColumn(CUSTOMER, F.concat("first_run", F.lit(":"), CUSTOMER))
    return found.unionByName(_with_features(with_prior_median(with_history(each.drop("_seen")))).select(columns))


def behavior_features(silver: DataFrame, columns: Iterable[str] = FEATURE_TABLE_COLUMNS,
                      busy_rows: int = BUSY_ROWS) -> DataFrame:
    """The feature table: one row per silver row with the five features.

    amount_deviation_ratio, transaction_count_1h, transaction_count_24h,
    is_new_country and distinct_countries_24h, beside the transaction columns
    and the label.  Only the named ``columns`` are returned; columns of the silver
    table can be named too.
    """
    columns = list(dict.fromkeys(columns))
    wanted = set(columns)
    df = with_event_epoch(silver)
    if wanted & set(FEATURE_COLUMNS):
        needed = wanted | {TX_ID, CUSTOMER, TIME, EPOCH, COUNTRY, AMOUNT}
        df = _with_features(with_history_and_median(df.select(*(c for c in df.columns if c in needed)), busy_rows))
    return df.select(*columns)
