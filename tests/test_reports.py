"""Queue reports, evaluation helpers and profiles over a small hand-worked queue."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txwatch.operators import alerts, profiling, reports

# id, customer, amount, country, type, new country, label, raw score
SCORED = [
    ("t1", "A", 10.0, "EE", "CARD", 0, "NORMAL", 0.9),
    ("t2", "A", 20.0, "LV", "CARD", 1, "FRAUD", 0.9),
    ("t3", "B", 30.0, None, "WIRE", 1, None, 0.8),
    ("t4", "B", 40.0, "EE", "CARD", 0, "NORMAL", 0.1),
    ("t5", "C", 50.0, "EE", None, 0, "NORMAL", 0.2),
]


@pytest.fixture(scope="module")
def ranked(spark):
    rows = [(i, c, dt.datetime(2024, 1, 1 + int(i[1]) % 2), a, "EUR", country, kind, 2.0, 1, 1, new, 1, label, score)
            for i, c, a, country, kind, new, label, score in SCORED]
    table = spark.createDataFrame(rows, (
        "transaction_id string, customer_id string, transaction_timestamp timestamp, amount_eur double, currency string, "
        "country string, transaction_type string, amount_deviation_ratio double, transaction_count_1h long, "
        "transaction_count_24h long, is_new_country int, distinct_countries_24h int, generated_scenario string, "
        "anomaly_score_raw double"))
    # Three of five rows lie above the 0.45 quantile.
    return alerts.with_risk_and_flag(table, 0.55)


@pytest.fixture(scope="module")
def gold(ranked):
    return alerts.analyst_queue(ranked, dt.datetime(2024, 2, 1))


def tuples(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_queue_reports(gold):
    listing = tuples(reports.queue_listing(gold))
    assert [r[:4] for r in listing] == [(1, "t1", "A", 90.0), (2, "t2", "A", 90.0), (3, "t3", "B", 60.0)]
    assert tuples(reports.queue_kpis(gold)) == [(3, 90.0, 80.0)]
    assert tuples(reports.alerts_by(gold, "country"), "country") == [(None, 1), ("EE", 1), ("LV", 1)]
    assert tuples(reports.alerts_by(gold, "transaction_type"), "transaction_type") == [("CARD", 2), ("WIRE", 1)]
    assert tuples(reports.amount_vs_risk(gold), "transaction_id") == [("t1", 10.0, 90.0), ("t2", 20.0, 90.0), ("t3", 30.0, 60.0)]
    assert tuples(reports.customer_alert_summary(gold), "customer_id") == [("A", 2, 90.0, 30.0, 1, 2), ("B", 1, 60.0, 30.0, 3, 0)]


@pytest.mark.parametrize("filters, kept", [
    ({}, ["t1", "t2", "t3"]),
    ({"countries": ["EE", "LV"]}, ["t1", "t2"]),
    ({"customers": ["B", "C"]}, ["t3"]),
    ({"countries": []}, []),
])
def test_queue_filters(gold, filters, kept):
    assert [r.transaction_id for r in reports.filter_queue(gold, **filters).orderBy(alerts.RANK).collect()] == kept


def test_scored_rows_and_daily_counts(ranked):
    assert "generated_scenario" not in alerts.scored_transactions(ranked).columns
    review = {r.transaction_id: (r.generated_scenario, r.model_outlier_flag) for r in alerts.review_rows(ranked).collect()}
    assert review == {"t1": ("NORMAL", 1), "t2": ("FRAUD", 1), "t3": (None, 1), "t4": ("NORMAL", 0), "t5": ("NORMAL", 0)}
    daily = reports.daily_alert_counts(ranked, F.to_date("transaction_timestamp"))
    assert tuples(daily, "tx_date") == [(dt.date(2024, 1, 1), 2, 1, 0.5), (dt.date(2024, 1, 2), 3, 2, pytest.approx(2 / 3))]


def test_profiles(ranked):
    assert tuples(profiling.row_counts(ranked, alerts.FLAG)) == [(5, 3)]
    assert tuples(profiling.label_distribution(ranked)) == [(None, 1), ("FRAUD", 1), ("NORMAL", 3)]
    assert [r.transaction_id for r in profiling.preview(ranked, 2, ["transaction_id"]).collect()] == ["t1", "t2"]
    means = {r.generated_scenario: (r.transactions, r.is_new_country) for r in profiling.means_by_label(ranked).collect()}
    assert means == {None: (1, 1.0), "FRAUD": (1, 1.0), "NORMAL": (3, 0.0)}


def test_one_score_for_all_rows_still_gives_each_its_own_rank(spark):
    rows = spark.range(3000).select(F.format_string("t%04d", "id").alias("transaction_id"), F.lit(0.7).alias(alerts.SCORE))
    queue = alerts.with_queue_rank(rows).orderBy("transaction_id").collect()
    assert [r[alerts.RANK] for r in queue] == list(range(1, 3001))
