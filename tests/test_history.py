"""Jobs over past loads and runs: cut-offs, backfilled queues, retraining, rollback and the accounting of records."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, frame_diff
from txwatch.functions.columns import FEATURE_COLUMNS
from txwatch.operators import alerts, cleaning, evaluation, forest
from txwatch.operators.features import behavior_features, features_by_run
from txwatch.operators.ranking import with_group_ranks, with_running_sum
from txwatch.plans import audit, backfill, model, rollback
from txwatch.plans import evaluation as evaluation_jobs
from txwatch.plans.silver import bronze, silver
from txwatch.sources.tables import TableStore


def test_running_sums_and_ranks_within_groups(spark):
    random.seed(3)
    rows = [(random.choice("ab"), random.randrange(40), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, i int").withColumn("one", F.lit(1))
    got = {r.i: r.place for r in with_running_sum(df, "one", [F.col("v").desc(), F.col("i")], "place", "g").collect()}
    for g in "ab":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[r[2]] for r in ordered] == list(range(1, len(ordered) + 1))
    for r in with_group_ranks(df, "g", "v").collect():
        same = [v for g, v, _ in rows if g == r.g]
        assert (r.below, r.ties, r.n) == (sum(v < r.v for v in same), same.count(r.v), len(same))


@pytest.mark.parametrize("labels", [(0, 1), (0,), (1,), ()])
def test_ranking_quality_counts_all_pairs(spark, labels):
    random.seed(1)
    rows = [(random.randrange(12) / 10, random.choice(labels)) for _ in range(80)] if labels else []
    got = evaluation.ranking_quality(spark.createDataFrame(rows, "anomaly_score_raw double, actual_anomaly long")).first()
    pairs = list(itertools.product([s for s, a in rows if a], [s for s, a in rows if not a]))
    share = sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) if pairs else None
    assert tuple(got) == (len(rows), sum(a for _, a in rows), share and pytest.approx(share))


def test_cutoffs_and_record_outcomes_match_sql(spark, sf_small):
    assert_matches_sql(evaluation_jobs.calibrate_cutoff_on_outcomes(spark, sf_small), evaluation_jobs.CALIBRATE_CUTOFF_SQL,
                       sf_small, ["cutoff"])
    assert_matches_sql(audit.account_for_landed_records(spark, sf_small), audit.RECORD_OUTCOMES_SQL, sf_small,
                       ["source_file", "outcome"])


def test_a_backfilled_queue_equals_one_made_on_the_day(spark, sf_small):
    """Runs of the past see only what was loaded by then."""
    nodes = model.saved_forest(spark, sf_small)
    days = [dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 20, tzinfo=dt.timezone.utc)]
    runs = spark.createDataFrame([(d,) for d in [*days, dt.datetime(2020, 1, 1)]], "scored_at timestamp")
    got = backfill.queues_of_runs(backfill.scores_as_of(silver(spark, sf_small), runs, nodes)).toPandas()
    assert got["scored_at"].nunique() == 2
    for day, (_, queue) in zip(days, got.groupby("scored_at")):
        then = behavior_features(cleaning.clean_transactions(bronze(spark, sf_small).filter(F.col("ingested_at") < F.lit(day))))
        scored = alerts.with_risk_and_flag(forest.score_with_forest(then, nodes))
        expected = alerts.with_queue_rank(alerts.filter_outliers(scored)).select(*got.columns[1:]).toPandas()
        assert not frame_diff(queue.drop(columns="scored_at"), expected, [alerts.RANK])


def test_runs_that_found_the_same_features_share_a_row(spark):
    """Only the late row, first seen by the last run, changes what the runs before it found."""
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    rows = [(f"t{d}", "A", day(d), 10.0 * d, "EE", seen) for d, seen in ((1, 0), (3, 0), (5, 0), (10, 0), (20, 1), (9, 2))]
    rows += [("other", "B", day(1), 5.0, None, 0), ("unseen", "B", day(2), 5.0, None, 3)]
    silver = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_timestamp timestamp, amount_eur double, "
                                         "country string, seen int")
    for busy_rows, spans in ((10, {("t10", 0, 1), ("t10", 2, 2), ("t20", 1, 1), ("t20", 2, 2), ("t9", 2, 2), ("other", 0, 2),
                                   ("t1", 0, 2), ("t3", 0, 2), ("t5", 0, 2)}), (3, None)):
        got = features_by_run(silver, "seen", 3, busy_rows).collect()
        assert spans is None or {(r.transaction_id, r.first_run, r.last_run) for r in got} == spans and len(got) == len(spans)
        for run in range(3):
            then = behavior_features(silver.filter(F.col("seen") <= run), ["transaction_id", *FEATURE_COLUMNS]).collect()
            assert sorted(tuple(r) for r in then) == sorted((r.transaction_id, *r[3:]) for r in got if r.first_run <= run <= r.last_run)


def test_a_new_forest_is_used_only_if_it_ranks_better(spark):
    """Anomalies have large amounts; the saved forests know nothing, or all that is needed."""
    rows = [(f"t{i}", dt.date(2024, 1 + i % 2, 1), None if i % 20 < 2 else "NORMAL", 30.0 + i if i % 20 < 2 else 1.0 + i % 7 / 10)
            for i in range(600)]
    matrix = spark.createDataFrame(rows, f"transaction_id string, month date, generated_scenario string, {FEATURE_COLUMNS[0]} double")
    matrix = matrix.withColumns({c: F.lit(1.0) for c in FEATURE_COLUMNS[1:]})
    blind = spark.createDataFrame([(0, 0, None, None, 256, 10**9)], forest.NODE_SCHEMA)
    perfect = spark.createDataFrame([(0, 0, 0, 20.0, 256, None), (0, 1, None, None, 255, 9 * 10**9), (0, 2, None, None, 1, 10**9)],
                                    forest.NODE_SCHEMA)
    for saved, replaced in ((blind, True), (perfect, False)):
        store = TableStore.fresh(spark, "retrain")
        store.refresh(saved, model.FOREST)
        got = {r.model: r for r in model.replace_if_better(matrix, store).collect()}
        assert (got["new"].in_use, got["saved"].in_use) == (int(replaced), int(not replaced))
        assert {(r.tested, r.anomalies) for r in got.values()} == {(300, 30)} and got["new"].roc_auc > 0.9
        assert store.read(model.FOREST).count() == (store.read(model.CANDIDATE).count() if replaced else saved.count())
