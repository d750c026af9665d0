import pytest

from txnrisk.operators import preprocessing as pp


def test_scaling_fills_missing_and_infinite_values_and_keeps_the_order_of_features(spark):
    rows = [(1.0, 7, None), (None, 7, 4.0), (float("inf"), 7, 8.0), (6.0, 7, float("nan"))]
    fit = spark.createDataFrame(rows, "b double, same int, a double")
    found = pp.scaling_dict(pp.fit_scaling(fit, ["b", "same", "a"], {"b": 3.5, "same": 7.0, "a": 6.0}))
    assert list(found) == ["b", "same", "a"]
    assert found["b"] == pytest.approx((3.5, 3.125**0.5))
    assert found["same"] == (7.0, 1.0)
    assert found["a"] == pytest.approx((6.0, 2**0.5))
