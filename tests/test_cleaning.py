import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from txwatch.operators import cleaning
from txwatch.plans import silver

BRONZE = ("transaction_id string, customer_id string, transaction_timestamp string, amount_eur string, "
          "currency string, country string, transaction_type string, generated_scenario string, "
          "ingested_at timestamp, source_file string")
T0 = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)


def row(tid, amount="10.00", ts="2024-03-01T12:00:00Z", cust="C1", country=" ee ", when=T0, src="/mnt/a.json"):
    return (tid, cust, ts, amount, "eur", country, "card_payment", "normal", when, src)


def test_values_that_pass_and_fail(spark):
    rows = [
        row("zero", amount="0"), row("nan", amount="NaN"), row("inf", amount="Infinity"), row("", amount="5"),
        row("tab", country="\tEE"), row("offset", ts="2024-03-01T12:00:00+02:00"), row("neg", amount="-1"),
        row("comma", amount="1,234.50"), row("bad-time", ts="not-a-time"), row("feb30", ts="2024-02-30T10:00:00Z"),
        row("no-cust", cust=None),
    ]
    out = {r.transaction_id: r for r in cleaning.clean_transactions(spark.createDataFrame(rows, BRONZE)).collect()}
    assert set(out) == {"nan", "inf", "", "tab", "offset"}
    assert out["tab"].country == "\tEE"
    assert out["nan"].country == "EE" and out["nan"].currency == "EUR"
    assert out["offset"].transaction_timestamp.replace(tzinfo=None) == dt.datetime(2024, 3, 1, 10, 0)


def test_invalid_first_copy_yields_to_valid_later_copy(spark):
    rows = [row("t1", amount="n/a", when=T0), row("t1", amount="12.5", when=T1), row("t2", amount="1", when=T1),
            row("t2", amount="2", when=T0)]
    out = {r.transaction_id: r.amount_eur for r in cleaning.clean_transactions(spark.createDataFrame(rows, BRONZE)).collect()}
    assert out == {"t1": 12.5, "t2": 2.0}


def test_rejected_rows_carry_their_first_failed_check(spark):
    rows = [row(None, cust=None), row("a", cust=None), row("b", ts="N/A", amount="x"), row("c", amount="EUR 1"),
            row("d", amount="-250.00"), row("ok")]
    out = {r.transaction_id: r.reason for r in cleaning.rejected_transactions(spark.createDataFrame(rows, BRONZE)).collect()}
    assert out == {None: "missing_transaction_id", "a": "missing_customer_id", "b": "bad_timestamp",
                   "c": "bad_amount", "d": "non_positive_amount"}


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([row("x", country=" \tde "), row("y", country="überweisung")], BRONZE)
    once = cleaning.normalize_codes(df)
    assert once.collect() == cleaning.normalize_codes(once).collect()
    assert {r.country for r in once.collect()} == {"\tDE", "ÜBERWEISUNG"}


def test_silver_matches_reference_sql(spark, sf_small):
    assert_matches_sql(silver.silver(spark, sf_small), silver.SILVER_SQL, sf_small, key=["transaction_id"])


def test_quarantine_matches_reference_sql(spark, sf_small):
    assert_matches_sql(silver.quarantine_rejected_transactions(spark, sf_small), silver.QUARANTINE_SQL, sf_small)


def test_dedupe_keeps_one_row_per_id(spark, sf_small):
    s = silver.silver(spark, sf_small)
    assert s.count() == s.select("transaction_id").distinct().count()
    assert s.filter(F.col("amount_eur") <= 0).count() == 0


def test_no_task_sorts_many_more_rows_than_it_should(spark):
    """One id has half of all rows; it is shared among tasks, and each id still keeps its first copy."""
    rows = spark.range(8000).select(
        F.when(F.col("id") % 2 == 0, "").otherwise((F.col("id") % 1999).cast("string")).alias("transaction_id"),
        *(F.lit(None).cast("string").alias(c) for c in cleaning.COPY_ORDER[1:]), (8000 - F.col("id")).alias("ingested_at"))
    kept = cleaning.dedupe_by_key(rows.coalesce(1), task_rows=500)
    assert {r.transaction_id: r.ingested_at for r in kept.collect()} == {
        r.transaction_id: r.first for r in rows.groupBy("transaction_id").agg(F.min("ingested_at").alias("first")).collect()}
    assert kept.rdd.getNumPartitions() >= 8000 // 500
