import pytest

from txnrisk.operators.drift import feature_drift


def test_drift_profiles_both_periods(spark):
    rows = [("fit", float(v), 1.0) for v in (1, 2, 3, 4)] + [("test", 10.0, None), ("test", 12.0, float("inf"))]
    df = spark.createDataFrame(rows, "period string, a double, b double")
    out = {r["feature_name"]: r for r in feature_drift(df, ["a", "b"]).collect()}
    a = out["a"]
    assert (a["fit_mean"], a["fit_median"], a["test_mean"], a["test_null_share"]) == (2.5, 2.5, 11.0, 0.0)
    assert a["mean_shift_in_fit_std"] == pytest.approx((11.0 - 2.5) / 1.118033988749895)
    b = out["b"]
    assert b["test_null_share"] == 1.0 and b["test_mean"] is None and b["mean_shift_in_fit_std"] is None
