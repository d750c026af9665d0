from txnrisk.sources.csv_lines import HEADER, infer_schema, parse_lines, row_counts

# Made-up export lines covering the damage the parser must handle.
LINES = [
    ("a.csv", 1, "﻿" + HEADER),
    ("a.csv", 2, "1,PAYMENT,9839.64,C1,170136.0,160296.36,M1,0.0,0.0,0,0\r"),
    ("a.csv", 3, "   "),
    ("a.csv", 4, "# a comment, with commas"),
    ("a.csv", 5, HEADER),
    ("a.csv", 6, '2, "TRANSFER" ,"1,234.56",C2,1.234560e+05,n/a,"C3",NaN,12.5.1,1,0'),
    ("a.csv", 7, "3,CASH_OUT,5.0,C4,0,0,C5,0,0,0"),
    ("a.csv", 8, "x4,cash_in,-,C6,,null,C7,0.0,0.0,+1,-0"),
    ("b.csv", 1, "step,type"),
]


def _frame(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string").withColumn("line_id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(0))


def test_parse(spark):
    typed, quarantine = parse_lines(_frame(spark))
    rows = {(r["file_name"], r["line_no"]): r for r in typed.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 6), ("a.csv", 8)}
    first = rows[("a.csv", 2)]
    assert (first["step"], first["type"], first["amount"], first["isFlaggedFraud"]) == (1, "PAYMENT", 9839.64, 0)
    odd = rows[("a.csv", 6)]
    assert odd["type"] == "TRANSFER" and odd["amount"] is None and odd["oldbalanceOrg"] == 123456.0
    assert odd["newbalanceOrig"] is None and odd["nameDest"] == "C3" and odd["oldbalanceDest"] is None and odd["newbalanceDest"] is None
    bad_text = rows[("a.csv", 8)]
    assert bad_text["step"] is None and bad_text["amount"] is None and bad_text["oldbalanceOrg"] is None
    assert bad_text["isFraud"] == 1 and bad_text["isFlaggedFraud"] == 0 and bad_text["type"] == "cash_in"
    reasons = sorted((r["file_name"], r["line_no"], r["reason"]) for r in quarantine.collect())
    assert reasons == [("a.csv", 7, "fields:10"), ("b.csv", 1, "missing_header")]


def test_quotes_that_are_not_closed_reach_to_the_end(spark):
    # Made-up broken lines: a quote opened in the last field, and one in the first.
    lines = [("c.csv", 2, '1,DEBIT,5.0,C1,0,0,C2,0,0,0,"1'), ("c.csv", 3, '"1,DEBIT,5.0,C1,0,0,C2,0,0,0,0')]
    typed, quarantine = parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    assert [r["line_no"] for r in typed.collect()] == [2]
    assert [(r["line_no"], r["reason"]) for r in quarantine.collect()] == [(3, "fields:1")]


def test_infer_schema_uses_every_value(spark):
    types = {r["column"]: r["dtype_inferred"] for r in infer_schema(_frame(spark)).collect()}
    assert types["step"] == "string"  # one value is 'x4'
    assert types["isFraud"] == "int" and types["type"] == "string"
    assert types["amount"] == "string" and types["oldbalanceDest"] == "string"


def test_row_count_counts_lines(spark):
    counts = {r["file_name"]: (r["line_count"], r["row_count"]) for r in row_counts(_frame(spark)).collect()}
    assert counts == {"a.csv": (8, 7), "b.csv": (1, 0)}
