"""The modelling jobs from features to their results."""

from pyspark.sql import functions as F
from txwatch.functions.columns import FEATURE_COLUMNS
from txwatch.plans import model


def test_a_month_is_tested_by_a_forest_of_earlier_months(spark):
    """Each month has 100 rows; from the second on, three of them stand out."""
    rows = [(f"t{m}-{i}", m, "HIGH_AMOUNT" if m > 1 and i < 3 else "NORMAL", 50.0 + i if m > 1 and i < 3 else 1.0 + i / 100)
            for m in (1, 2, 3) for i in range(100)]
    matrix = spark.createDataFrame(rows, f"transaction_id string, m int, generated_scenario string, {FEATURE_COLUMNS[0]} double")
    matrix = matrix.withColumns({"month": F.make_date(F.lit(2024), "m", F.lit(1)), **{c: F.lit(1.0) for c in FEATURE_COLUMNS[1:]}})
    got = [(r.month.month, r.trained_on, r.tested, r.anomalies, r.alerts, r.tp) for r in model.backtest(matrix).orderBy("month").collect()]
    assert [r[:4] for r in got] == [(2, 100, 100, 3), (3, 200, 100, 3)]
    assert all(tp == alerts for *_, alerts, tp in got)
