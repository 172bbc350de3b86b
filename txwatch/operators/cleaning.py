"""Bronze to silver: typing, normalising, validating and de-duplicating.

The steps run in this order so that an invalid copy of a transaction can
never hide a valid one: validity is decided per row before one copy per
transaction id is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampType

from txwatch.functions.columns import CODE_COLUMNS, LINEAGE_COLUMNS, SILVER_COLUMNS
from txwatch.functions.parsing import normalize_code, parse_amount, parse_timestamp
from txwatch.sources.tables import TASK_ROWS, tasks_for

# Order in which copies of one transaction compete; the first wins.  The key
# is excluded; the remaining silver columns break every remaining tie.
COPY_ORDER = (
    "ingested_at",
    "source_file",
    "customer_id",
    "transaction_timestamp",
    "amount_eur",
    "currency",
    "country",
    "transaction_type",
    "generated_scenario",
)

# Groups of ids whose rows are counted to find ids that repeat very often.
KEY_BUCKETS = 1024

# Reasons for rejecting a bronze row, in the order they are checked.
REJECT_REASONS = (
    "missing_transaction_id",
    "missing_customer_id",
    "bad_timestamp",
    "bad_amount",
    "non_positive_amount",
)


def _typed_timestamp(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.col(name)
    return parse_timestamp(name)


def _typed_amount(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, DoubleType):
        return F.col(name)
    return parse_amount(name)


def _as_string(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(StringType())
    return F.col(name).cast("string")


def cast_transactions(bronze: DataFrame) -> DataFrame:
    """Type the bronze records; keep lineage and drop any other column.

    Ids and codes become text, the timestamp text an instant and the amount
    text a double; values that do not parse become null, never an error.
    """
    return bronze.select(
        _as_string(bronze, "transaction_id").alias("transaction_id"),
        _as_string(bronze, "customer_id").alias("customer_id"),
        _typed_timestamp(bronze, "transaction_timestamp").alias("transaction_timestamp"),
        _typed_amount(bronze, "amount_eur").alias("amount_eur"),
        *[_as_string(bronze, c).alias(c) for c in CODE_COLUMNS],
        *[F.col(c) for c in LINEAGE_COLUMNS],
    )


def normalize_codes(df: DataFrame, cols=CODE_COLUMNS) -> DataFrame:
    """Trim spaces and upper-case the code columns; ids are left alone."""
    return df.withColumns({c: normalize_code(c) for c in cols})


def validity_condition() -> Column:
    """Both ids present (empty counts), a parsed time and an amount above 0.

    NaN and +Infinity compare above 0 in Spark, so they pass; 0 and negative
    amounts fail.
    """
    return (
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("transaction_timestamp").isNotNull()
        & F.col("amount_eur").isNotNull()
        & (F.col("amount_eur") > 0)
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep the typed rows that pass :func:`validity_condition`."""
    return df.filter(validity_condition())


def dedupe_by_key(df: DataFrame, key: str = "transaction_id", order=COPY_ORDER, keys: DataFrame | None = None,
                  task_rows: int = TASK_ROWS) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order``, nulls first.

    Rows are sorted by key to find it, so they are first dealt to tasks by their
    number: a file that compresses well holds far more rows than a task should sort.
    A key repeated millions of times (an empty partner id, a replayed file) is
    shared among tasks, which pass on one row each.  ``keys`` has the key of at
    least all rows of ``df``, where that is cheaper to read.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    pick = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_pick")
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    sizes = dict((keys or df).filter(F.col(key).isNotNull()).groupBy(bucket).count().collect())
    tasks = tasks_for(df.sparkSession, sum(sizes.values()), task_rows)
    # Ordinary keys fill all buckets alike.
    often = [b for b, rows in sizes.items() if rows > task_rows + 2 * sum(sizes.values()) // KEY_BUCKETS]
    picked = df.filter(~bucket.isin(often)).repartition(tasks, key).groupBy(key).agg(pick)
    if often:
        shared = df.filter(bucket.isin(often)).withColumn("_row", F.monotonically_increasing_id()).repartition(tasks, "_row")
        picked = picked.unionByName(shared.groupBy(key).agg(pick))
    return picked.select(key, *[F.col(f"_pick.{c}").alias(c) for c in (*order, *rest)]).select(*df.columns)


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Bronze records to silver: one valid, typed row per transaction id."""
    typed = cast_transactions(bronze)
    return dedupe_by_key(filter_valid(normalize_codes(typed)), keys=typed.select("transaction_id")).select(*SILVER_COLUMNS)


def reject_reason() -> Column:
    """The first failed cleaning check of a raw bronze row, else null."""
    ts = parse_timestamp("transaction_timestamp")
    amount = parse_amount("amount_eur")
    return (
        F.when(F.col("transaction_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("customer_id").isNull(), F.lit(REJECT_REASONS[1]))
        .when(ts.isNull(), F.lit(REJECT_REASONS[2]))
        .when(amount.isNull(), F.lit(REJECT_REASONS[3]))
        .when(amount <= 0, F.lit(REJECT_REASONS[4]))
    )


def rejected_transactions(bronze: DataFrame) -> DataFrame:
    """Every bronze row cleaning drops as invalid, raw text kept, with the
    first failed check as ``reason``.  Valid duplicates are not rejects."""
    return (
        bronze.select(
            F.col("transaction_id").cast("string").alias("transaction_id"),
            F.col("customer_id").cast("string").alias("customer_id"),
            F.col("transaction_timestamp").cast("string").alias("transaction_timestamp"),
            F.col("amount_eur").cast("string").alias("amount_eur"),
            "source_file",
            "ingested_at",
            reject_reason().alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
