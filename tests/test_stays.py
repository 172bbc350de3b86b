import datetime as dt

from tests.compare import assert_matches_sql
from txwatch.operators.explain import feature_effects
from txwatch.operators.stays import alert_cases, queue_stays
from txwatch.plans import queue


def at(day, second=0.0):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_alerts_at_most_an_hour_apart_are_one_case(spark):
    rows = [("A", at(1, 0.9), 1.0, 90.0, 3), ("A", at(1, 3600.2), 2.0, 95.0, 1), ("A", at(1, 7200.9), 4.0, 80.0, 4),
            ("A", at(1, 10801.0), 8.0, 70.0, 5), ("a", at(1, 5.0), 16.0, 94.0, 2)]
    df = spark.createDataFrame(rows, "customer_id string, transaction_timestamp timestamp, amount_eur double, "
                                     "ml_risk_score double, analyst_queue_rank int")
    got = {(r.customer_id, r.alerts, r.alerted_amount, r.max_risk, r.best_rank) for r in alert_cases(df).collect()}
    assert got == {("A", 3, 7.0, 95.0, 1), ("A", 1, 8.0, 70.0, 5), ("a", 1, 16.0, 94.0, 2)}


def test_a_missed_run_ends_a_stay(spark):
    held = {"x": (1, 2, 4), "y": (2,), "w": (3,), "z": (4,)}
    rows = [(t, at(d), 50.0 + d) for t, days in held.items() for d in days] + [("x", at(1), 51.0)]
    stays = queue_stays(spark.createDataFrame(rows, "transaction_id string, scored_at timestamp, ml_risk_score double"))
    got = {(r.transaction_id, r.runs, r.waited_seconds, r.left_at is None, r.max_risk) for r in stays.collect()}
    day = 86400
    assert got == {("x", 2, 2 * day, False, 52.0), ("x", 1, 0, True, 54.0), ("y", 1, day, False, 52.0),
                   ("w", 1, day, False, 53.0), ("z", 1, 0, True, 54.0)}


def _scores(alerts, nodes):
    from txwatch.operators.forest import score_with_forest

    return score_with_forest(alerts, nodes).collect()


def test_cases_and_stays_match_reference_sql(spark, sf_small):
    assert_matches_sql(queue.queue_aging(spark, sf_small), queue.QUEUE_AGING_SQL, sf_small, ["transaction_id", "entered_at"])
    assert_matches_sql(queue.group_alerts_into_cases(spark, sf_small), queue.ALERT_CASES_SQL, sf_small,
                       ["customer_id", "first_alert_at"])
