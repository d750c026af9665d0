import pytest
from pyspark.sql import functions as F

from txnrisk.functions import day_of_step, format_count, format_money, format_percent, hour_of_day, safe_divide


def test_safe_divide_fills_only_zero_denominators(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (None, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(safe_divide("a", "b", 0.0)).collect()]
    assert got == [0.0, None, 0.0, 1.5]
    got_null = [r[0] for r in df.select(safe_divide("a", "b", None)).collect()]
    assert got_null == [None, None, None, 1.5]


def test_hour_and_day_of_step(spark):
    df = spark.createDataFrame([(1,), (24,), (25,)], "step int")
    got = [(r[0], r[1]) for r in df.select(hour_of_day("step"), day_of_step("step")).collect()]
    assert got == [(1, 0), (24, 0), (1, 1)]


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567, 13146.275, 0.0077, 0.00125)], "n long, m double, r double, h double")
    row = df.select(
        format_count(F.col("n")), format_money(F.col("m")), format_percent(F.col("r")), format_percent(F.col("h"))
    ).first()
    assert row[0] == "1,234,567"
    # The double nearest to 13146.275 is a little smaller.
    assert row[1] == "$13,146.27"
    assert row[2] == "0.77%"
    assert row[3] == "0.12%"


def test_formats_keep_nulls(spark):
    df = spark.createDataFrame([(None, None)], "n long, m double")
    row = df.select(format_count(F.col("n")), format_money(F.col("m"))).first()
    assert row[0] is None and row[1] is None


def test_money_is_rounded_by_its_exact_value(spark):
    values = [0.125, 0.375, -2.675, 1.005, 99.995, 0.0, 1e9 + 0.555, -0.5, 123456789.125, 0.015625]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    assert [r[0] for r in df.select(format_money(F.col("m"))).collect()] == [f"${v:,.2f}" for v in values]


@pytest.mark.parametrize("scale", [1, 1000])
def test_small_and_large_numbers_are_rounded_as_python_does(spark, scale):
    numbers = [scale * i / d for d in (200, 1000, 1 << 14, 7e5) for i in range(-20, 900)] + [0.005, 0.015, 0.025, 0.055, 1e-9, 0.125, 0.375, 1e12 + 0.125]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", format_money(F.col("x")).alias("money"), format_percent(F.col("x")).alias("percent")).collect()
    for r in rows:
        assert float(r.money[1:].replace(",", "")) == float(f"{r.x:.2f}"), r.x
        assert float(r.percent[:-1].replace(",", "")) == float(f"{r.x * 100:.2f}"), r.x
        assert r.x < 0 or r.money == f"${r.x:,.2f}"
