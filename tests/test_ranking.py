import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from txwatch.operators import alerts, evaluation, reports
from txwatch.operators.ranking import value_ranks
from txwatch.plans import evaluation as eval_jobs
from txwatch.plans import queue, scores

# id, raw score, label, expected risk, flags at contamination 0.25 and 0.375 and at the 0.5 cut-off.
SCORES = [
    ("s1", 0.40, "NORMAL", 12.5, 0, 0, 0),
    ("s2", 0.45, "NORMAL", 31.25, 0, 0, 0),
    ("s3", 0.45, "NEW_COUNTRY", 31.25, 0, 0, 0),
    ("s4", 0.50, "NORMAL", 50.0, 0, 0, 0),
    ("s5", 0.60, None, 62.5, 0, 0, 1),
    ("s6", 0.70, "NORMAL", 81.25, 0, 1, 1),
    ("s7", 0.70, "HIGH_VELOCITY", 81.25, 0, 1, 1),
    ("s8", 0.80, "COMBINED", 100.0, 1, 1, 1),
]


@pytest.fixture()
def scored(spark):
    rows = [(i, s, label) for i, s, label, *_ in SCORES]
    return spark.createDataFrame(rows, "transaction_id string, anomaly_score_raw double, generated_scenario string")


def test_risk_and_contamination_flags(scored):
    for c, col in ((0.25, 4), (0.375, 5)):
        out = {r.transaction_id: r for r in alerts.with_risk_and_flag(scored, c).collect()}
        for row in SCORES:
            assert out[row[0]].ml_risk_score == pytest.approx(row[3])
            assert out[row[0]].model_outlier_flag == row[col], (c, row[0])


def test_ties_at_the_cut_off_shrink_the_queue_and_ranks_are_gap_free(scored):
    for c, expected in ((0.25, ["s8"]), (0.375, ["s8", "s6", "s7"])):
        ranked = alerts.with_risk_and_flag(scored, c)
        queue_rows = alerts.with_queue_rank(alerts.filter_outliers(ranked)).orderBy(alerts.RANK).collect()
        assert [r.transaction_id for r in queue_rows] == expected
        assert [r.analyst_queue_rank for r in queue_rows] == list(range(1, len(expected) + 1))


def test_confusion_per_setting(scored):
    ranked = alerts.with_risk_and_flag(scored, 0.375)
    settings = [("0.25", evaluation.contamination_flag(0.25)), ("0.375", evaluation.contamination_flag(0.375)),
                ("auto", evaluation.cutoff_flag(0.5))]
    out = {r.setting: r for r in evaluation.threshold_settings(ranked, settings).collect()}
    assert (out["0.25"].tp, out["0.25"].fp, out["0.25"].fn, out["0.25"].tn) == (1, 0, 3, 4)
    assert (out["0.375"].tp, out["0.375"].fp, out["0.375"].fn, out["0.375"].tn) == (2, 1, 2, 3)
    assert (out["auto"].tp, out["auto"].fp, out["auto"].fn, out["auto"].tn) == (3, 1, 1, 3)
    assert out["0.375"].precision == pytest.approx(2 / 3) and out["auto"].recall == pytest.approx(0.75)


def test_ranks_do_not_depend_on_bucket_count(spark):
    df = spark.range(5000).select((F.col("id") % 97 / 97.0).alias("v"))
    a = sorted(value_ranks(df, "v", buckets=2).collect())
    b = sorted(value_ranks(df, "v", buckets=500).collect())
    assert a == b
    first = [r for r in a if r.v == 0.0][0]
    assert (first.below, first.ties, first.n) == (0, 52, 5000)


@pytest.mark.parametrize("module, job, sql, key", [
    (scores, "flag_by_contamination", "FLAG_BY_CONTAMINATION_SQL", "transaction_id"),
    (scores, "percentile_risk_score", "PERCENTILE_RISK_SQL", "transaction_id"),
    (scores, "top_risk_transactions", "TOP_RISK_SQL", "position"),
    (queue, "rank_queue", "RANK_QUEUE_SQL", "transaction_id"),
    (queue, "customer_alert_summary", "CUSTOMER_ALERT_SUMMARY_SQL", "customer_id"),
    (eval_jobs, "contamination_sweep", "CONTAMINATION_SWEEP_SQL", "contamination"),
    (eval_jobs, "compare_model_versions", "COMPARE_MODEL_VERSIONS_SQL", "model_version"),
])
def test_score_jobs_match_reference_sql(spark, sf_small, module, job, sql, key):
    assert_matches_sql(getattr(module, job)(spark, sf_small), getattr(module, sql), sf_small, key=[key])


def test_approx_risk_is_close_and_monotone(spark, sf_small):
    exact = scores.percentile_risk_score(spark, sf_small).toPandas().set_index("transaction_id")
    approx = scores.approx_risk_score(spark, sf_small).toPandas().set_index("transaction_id")
    joined = exact.join(approx["approx_risk_score"])
    assert (joined.ml_risk_score - joined.approx_risk_score).abs().max() <= 0.5
    ordered = joined.sort_values("anomaly_score_raw")
    assert ordered.approx_risk_score.is_monotonic_increasing


def test_an_empty_scoring_run_gives_an_empty_queue_and_null_figures(spark):
    scored = spark.createDataFrame([], "transaction_id string, anomaly_score_raw double")
    ranked = alerts.with_risk_and_flag(scored)
    assert ranked.count() == 0
    kpis = reports.queue_kpis(alerts.with_queue_rank(alerts.filter_outliers(ranked))).first()
    assert tuple(kpis) == (0, None, None)
