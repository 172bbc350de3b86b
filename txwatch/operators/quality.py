"""Data-quality audits of the bronze feed and the landed JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.columns import TRANSACTION_FIELDS
from txwatch.functions.parsing import is_json_object, parse_timestamp
from txwatch.operators.cleaning import cast_transactions, validity_condition


def duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Transaction ids sent more than once: copies, files, distinct amount
    texts, whether the copies disagree, and the first and last load times.

    One grouping with partial aggregation; copies disagree when the smallest
    and largest record (as a struct of the eight fields) differ.
    """
    record = F.struct(*[F.col(c) for c in TRANSACTION_FIELDS])
    return (
        bronze.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("amount_eur").alias("distinct_amounts"),
            (~F.min(record).eqNullSafe(F.max(record))).alias("conflicting"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def line_problem(body: str = "body"):
    """'blank' for empty or white-space lines, 'not_object' for lines that are
    not a JSON object, else null."""
    return F.when(F.col(body).rlike(r"^\s*$") | F.col(body).isNull(), F.lit("blank")).when(
        ~is_json_object(body), F.lit("not_object")
    )


def malformed_lines(landed: DataFrame) -> DataFrame:
    return (
        landed.select("file_path", "line_no", line_problem().alias("problem"),
                      F.length("body").cast("int").alias("body_length"))
        .filter(F.col("problem").isNotNull())
    )


def _value_kind(value: Column) -> Column:
    """The kind of a JSON value: string, number, boolean, null, object or array."""
    found = F.schema_of_variant(value)
    kinds = F.when(found == "STRING", "string").when(found == "BOOLEAN", "boolean").when(found == "VOID", "null")
    return kinds.when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array").otherwise("number")


def json_field_inventory(landed: DataFrame) -> DataFrame:
    """Per top-level field and value kind: lines and files carrying it.

    A line that repeats a field counts once for each kind that the field has.
    """
    objects = landed.filter(is_json_object("body"))
    entries = F.map_entries(F.from_json("body", "map<string,variant>"))
    fields = F.array_distinct(F.transform(
        entries, lambda e: F.struct(e["key"].alias("field"), _value_kind(e["value"]).alias("kind"))))
    return objects.select("file_path", F.inline(fields)).groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files")
    )


def rows_per_file(bronze: DataFrame) -> DataFrame:
    """Per landing file: its load time, records, valid records, repeated ids
    and the range of parsed transaction times."""
    typed = cast_transactions(bronze).withColumn("_valid", validity_condition())
    return typed.groupBy("source_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(F.col("_valid"), F.lit(False))).cast("long").alias("valid"),
        (F.count("transaction_id") - F.count_distinct("transaction_id")).alias("repeated"),
        F.min("transaction_timestamp").alias("min_time"),
        F.max("transaction_timestamp").alias("max_time"),
    )


def record_outcomes(bronze: DataFrame, silver: DataFrame, ranked: DataFrame, waiting: DataFrame) -> DataFrame:
    """Records per landing file and outcome, each record counted once.

    A bronze record is ``rejected`` as invalid, ``repeated`` when another copy
    of its transaction is kept in silver, or else that kept copy: ``queued`` or
    ``cleared`` if it is in ``ranked`` (by its flag), ``unscored`` if not.  Lines
    of ``waiting`` files count unless they are blank.  ``silver`` has each
    transaction's id and the file of its kept copy, so repeated copies are what
    remains of a file's valid records, and need not be told apart.
    """
    count = lambda found: F.count_if(found).cast("long")
    typed = cast_transactions(bronze).select("source_file", F.coalesce(validity_condition(), F.lit(False)).alias("valid"))
    files = typed.groupBy("source_file").agg(count(~F.col("valid")).alias("rejected"), count(F.col("valid")).alias("valid"))
    flags = ranked.select("transaction_id", F.col("model_outlier_flag").alias("flag"))
    kept = silver.join(flags, "transaction_id", "left").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept"), count(F.col("flag").isNull()).alias("unscored"),
        count(F.col("flag") == 0).alias("cleared"), count(F.col("flag") == 1).alias("queued"))
    files = files.join(kept, "source_file", "left").withColumn("repeated", F.col("valid") - F.coalesce("kept", F.lit(0)))
    outcomes = files.unpivot("source_file", ["rejected", "repeated", "unscored", "cleared", "queued"], "outcome", "records")
    lines = waiting.filter(~F.col("body").rlike(r"^\s*$")).groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    return outcomes.filter("records > 0").unionByName(lines.withColumn("outcome", F.lit("waiting")))


__all__ = ["duplicate_ids", "json_field_inventory", "line_problem", "malformed_lines", "parse_timestamp",
           "record_outcomes", "rows_per_file"]
