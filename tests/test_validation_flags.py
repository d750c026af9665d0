from txnrisk.operators.quality import FLAG_COLUMNS, suspicious_rows, validation_flags

from helpers import txn, txn_frame

# Worked cases: (type, amount, sender old/new, receiver, receiver old/new) -> flags that are true.
CASES = [
    (("PAYMENT", 100.0, 500.0, 400.0, "M1", 0.0, 0.0), {"flag_dest_balance_mismatch", "flag_dest_balance_zero_before_nonzero_amount", "flag_dest_is_merchant"}),
    (("TRANSFER", 200.0, 200.0, 0.0, "C2", 50.0, 250.0), set()),
    (("CASH_IN", 50.0, 0.0, 50.0, "C3", 100.0, 50.0), {"flag_sender_balance_mismatch", "flag_dest_balance_mismatch", "flag_org_balance_zero_before_nonzero_amount"}),
    (("CASH_OUT", 0.0, 0.0, 0.0, "C4", 0.0, 0.0), {"flag_amount_zero"}),
    (("DEBIT", -5.0, -10.0, -5.0, "C5", -1.0, -6.0), {"flag_amount_negative", "flag_oldbalanceOrg_negative", "flag_newbalanceOrig_negative", "flag_oldbalanceDest_negative", "flag_newbalanceDest_negative"}),
    (("PAYMENT", None, 10.0, 10.0, None, 0.0, 0.0), set()),
    (("PAYMENT", float("nan"), -1.0, float("nan"), "m7", float("nan"), 0.0), {"flag_oldbalanceOrg_negative"}),
]


def _rows():
    out = []
    for i, ((t, amount, oo, no, dest, od, nd), _) in enumerate(CASES):
        out.append(txn(i, 1, amount=amount, type_=t, old_org=oo, new_org=no, receiver=dest, old_dest=od, new_dest=nd))
    return out


def test_flags_match_worked_cases(spark):
    flagged = validation_flags(txn_frame(spark, _rows())).orderBy("txn_id").collect()
    for row, (_, expected) in zip(flagged, CASES):
        true_flags = {f for f in FLAG_COLUMNS if row[f]}
        assert true_flags == expected, (row["txn_id"], true_flags)
        assert all(row[f] is not None for f in FLAG_COLUMNS)


def test_errors_are_null_when_an_input_is_missing(spark):
    flagged = validation_flags(txn_frame(spark, _rows())).orderBy("txn_id").collect()
    assert flagged[5]["sender_balance_error"] is None
    assert flagged[0]["sender_balance_error"] == 0.0


def test_suspicious_rows_ignore_zero_amounts_and_merchants(spark):
    ids = sorted(r["txn_id"] for r in suspicious_rows(txn_frame(spark, _rows())).collect())
    assert ids == [0, 2, 4, 6]
