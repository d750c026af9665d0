import pytest

from txnrisk.operators.monitoring import hourly_monitoring, period_monitoring, prior_frame_spikes

from helpers import txn, txn_frame


def _hours(spark, fraud_by_hour, rows_per_hour=10):
    rows, i = [], 0
    for h, frauds in enumerate(fraud_by_hour, start=1):
        for k in range(rows_per_hour):
            rows.append(txn(i, h, fraud=1 if k < frauds else 0))
            i += 1
    return txn_frame(spark, rows)


def test_spike_after_ten_quiet_periods(spark):
    out = hourly_monitoring(_hours(spark, [0] * 10 + [1])).orderBy("hour").collect()
    assert out[-1]["fraud_rate_zscore_like"] == pytest.approx(3.0151, abs=1e-4)
    assert out[-1]["fraud_rate_spike_flag"] is True


def test_no_spike_after_nine_quiet_periods(spark):
    out = hourly_monitoring(_hours(spark, [0] * 9 + [1])).orderBy("hour").collect()
    assert out[-1]["fraud_rate_zscore_like"] == pytest.approx(2.8460, abs=1e-4)
    assert out[-1]["fraud_rate_spike_flag"] is False
    assert out[0]["fraud_rate_roll_std_24"] == 0.0 and out[0]["fraud_rate_zscore_like"] == 0.0


def test_daily_frame_cannot_flag_but_prior_frame_can(spark):
    rows, i = [], 0
    for day, (n, f) in enumerate([(20, 0)] * 7 + [(20, 20)]):
        for k in range(n):
            rows.append(txn(i, day * 24 + 1, fraud=1 if k < f else 0))
            i += 1
    df = txn_frame(spark, rows)
    daily = period_monitoring(df, "day", 7, False, False).orderBy("day").collect()
    assert daily[-1]["fraud_rate_zscore_like"] <= 6 / 7**0.5 + 1e-9
    assert not any(r["fraud_rate_spike_flag"] for r in daily)
    prior = prior_frame_spikes(df).orderBy("day").collect()
    # The seven quiet days have zero deviation, so the z-score is undefined, not a spike.
    assert prior[-1]["fraud_rate_zscore_prior"] is None and prior[-1]["fraud_rate_spike_flag"] is False
    assert prior[0]["prior_rate_mean_7"] is None and prior[1]["prior_rate_std_7"] is None


def test_approximate_type_quantiles_are_near_the_exact_ones(spark):
    import numpy as np

    from txnrisk.operators.monitoring import approx_type_summary

    rows = [(f"T{n}", float(i * i), 0) for n in (1, 2, 3, 4, 5, 3000) for i in range(n)]
    for r in approx_type_summary(spark.createDataFrame(rows, "type string, amount double, isFraud int")).collect():
        amounts = [a for t, a, _ in rows if t == r["type"]]
        for name, p in (("median_amount", 0.5), ("q95_amount", 0.95), ("q99_amount", 0.99)):
            low, high = np.quantile(amounts, [max(0, p - 0.01), min(1, p + 0.01)])
            assert low - 1e-9 <= r[name] <= high + 1e-9
