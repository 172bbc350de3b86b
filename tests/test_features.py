import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from txwatch.operators.features import behavior_features, with_history
from txwatch.operators.whole_history import whole_customers

SILVER = ("transaction_id string, customer_id string, transaction_timestamp timestamp, amount_eur double, "
          "currency string, country string, transaction_type string, generated_scenario string, "
          "ingested_at timestamp, source_file string")

# id, customer, time (UTC), amount, country, then the expected ratio, 1h, 24h,
# new-country flag and distinct countries in 24h.
WINDOW_EDGES = [
    ("t01", "A", "2024-03-01 00:00:00", 10.0, "EE", 1.0, 1, 1, 0, 1),
    ("t02", "A", "2024-03-01 00:30:00", 40.0, "EE", 1.0, 2, 2, 0, 1),
    ("t03", "A", "2024-03-01 01:00:00", 20.0, "FI", 1.0, 3, 3, 1, 2),
    ("t04", "A", "2024-03-01 01:00:01", 30.0, "EE", 1.5, 3, 4, 0, 2),
    ("t05", "A", "2024-03-02 00:00:00.1", 100.0, None, 5.0, 2, 6, 1, 3),
    ("t06", "A", "2024-03-02 00:00:00.9", 15.0, "DE", 0.5, 2, 6, 1, 3),
    ("t07", "A", "2024-03-03 07:33:20", 60.0, "FI", 3.0, 1, 1, 0, 1),
    ("t08", "B", "2024-03-01 00:00:00", 5.0, None, 1.0, 2, 2, 0, 1),
    ("t09", "B", "2024-03-01 00:00:00", 7.0, "EE", 1.0, 2, 2, 1, 1),
]


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_window_edges(spark):
    load = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(i, c, _ts(t), a, "EUR", k, "CARD_PAYMENT", "NORMAL", load, "/mnt/f.json") for i, c, t, a, k, *_ in WINDOW_EDGES]
    out = {r.transaction_id: r for r in behavior_features(spark.createDataFrame(rows, SILVER)).collect()}
    for tid, *_, ratio, c1h, c24h, new, countries in WINDOW_EDGES:
        got = out[tid]
        assert got.amount_deviation_ratio == pytest.approx(ratio), tid
        assert (got.transaction_count_1h, got.transaction_count_24h) == (c1h, c24h), tid
        assert (got.is_new_country, got.distinct_countries_24h) == (new, countries), tid


def test_a_busy_second_and_day_are_shared_among_tasks(spark):
    """One customer's day holds nearly all rows, and one of its seconds a tenth of them (made up for this test)."""
    start = 1_704_067_200
    rows = [(f"t{i:05}", "busy", start + (50_000 if i % 10 == 0 else i * 7 % 86_400), ("EE", "FI", None)[i % 3]) for i in range(20_000)]
    rows += [(f"u{i}", "busy", start + day * 86_400, "DE") for i, day in enumerate((-40, -2, -1, 1, 2))] + [("v", "quiet", start, "EE")]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, event_epoch long, country string")
    df = df.withColumn("transaction_timestamp", F.timestamp_seconds("event_epoch"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.transaction_id: r for r in with_history(df).withColumn("task", F.spark_partition_id()).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    held = Counter(r.task for r in got.values())
    assert len(held) > 4 and max(held.values()) < len(rows) / 3
    times, seen = sorted(s for _, c, s, _ in rows if c == "busy"), Counter()
    for place, (tid, _, second, country) in enumerate(sorted((r for r in rows if r[1] == "busy"), key=lambda r: (r[2], r[0])), 1):
        seen[country] += 1
        row, upto = got[tid], bisect_right(times, second)
        assert (row.customer_transaction_sequence, row.customer_country_sequence, row.historical_transaction_count) == (place, seen[country], place - 1)
        assert (row.transaction_count_1h, row.transaction_count_24h) == (upto - bisect_left(times, second - 3600), upto - bisect_left(times, second - 86_400))


def test_short_histories_equal_shared_ones(spark):
    """A history of one task's work gives the same features as one shared among tasks (made-up rows)."""
    load = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"t{i}", f"c{i * i % 7}", start + dt.timedelta(seconds=i * i * 7919 % 900_000), float(i * 31 % 97 + 1), "EUR",
             ("EE", "FI", None, "DE")[i * i % 11 % 4], "CARD_PAYMENT", "NORMAL", load, "/mnt/f.json") for i in range(1500)]
    df = spark.createDataFrame(rows, SILVER)
    short, mixed, shared = (sorted(behavior_features(df, busy_rows=most).drop("country").collect()) for most in (1500, 300, 0))
    assert len(short) == 1500 and short == mixed == shared


def test_tables_for_one_task_part_no_customer():
    batches = [pa.RecordBatch.from_pydict({"customer": list(text)}) for text in ("aab", "bbb", "bbc", "dd", "e")]
    tables = [t["customer"].to_pylist() for t in whole_customers(batches, "customer", 4)]
    assert tables == [list("aa"), list("bbbbbb"), list("cdd"), list("e")]
