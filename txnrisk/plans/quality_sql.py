"""Definition SQL (DuckDB, over a ``txns`` view) for the data-quality jobs."""

from txnrisk.plans.monitoring_sql import CLEAN

_SOURCE = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest",
           "newbalanceDest", "isFraud", "isFlaggedFraud"]
_DOUBLES = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}
_CONTENT = ", ".join(_SOURCE)

FLAGS_CTE = CLEAN + """
, f AS (
  SELECT *,
    coalesce(amount < 0, false) AS flag_amount_negative,
    coalesce(amount = 0, false) AS flag_amount_zero,
    coalesce(oldbalanceOrg < 0, false) AS flag_oldbalanceOrg_negative,
    coalesce(newbalanceOrig < 0, false) AS flag_newbalanceOrig_negative,
    coalesce(oldbalanceDest < 0, false) AS flag_oldbalanceDest_negative,
    coalesce(newbalanceDest < 0, false) AS flag_newbalanceDest_negative,
    abs(oldbalanceOrg - amount - newbalanceOrig) AS sender_balance_error,
    coalesce(abs(oldbalanceOrg - amount - newbalanceOrig) > 0.001, false) AS flag_sender_balance_mismatch,
    abs(oldbalanceDest + amount - newbalanceDest) AS dest_balance_error,
    coalesce(abs(oldbalanceDest + amount - newbalanceDest) > 0.001, false) AS flag_dest_balance_mismatch,
    coalesce(oldbalanceOrg = 0 AND amount > 0, false) AS flag_org_balance_zero_before_nonzero_amount,
    coalesce(oldbalanceDest = 0 AND amount > 0, false) AS flag_dest_balance_zero_before_nonzero_amount,
    coalesce(starts_with(nameDest, 'M'), false) AS flag_dest_is_merchant
  FROM t
)"""

FLAG_NAMES = ["flag_amount_negative", "flag_amount_zero", "flag_oldbalanceOrg_negative", "flag_newbalanceOrig_negative",
              "flag_oldbalanceDest_negative", "flag_newbalanceDest_negative", "flag_sender_balance_mismatch",
              "flag_dest_balance_mismatch", "flag_org_balance_zero_before_nonzero_amount",
              "flag_dest_balance_zero_before_nonzero_amount", "flag_dest_is_merchant"]

VALIDATION_FLAGS_SQL = FLAGS_CTE + f"""
SELECT txn_id, received_at, {", ".join(FLAG_NAMES)}, sender_balance_error, dest_balance_error FROM f
"""

SUSPICIOUS_ROWS_SQL = """
SELECT * FROM txns
WHERE coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END < 0, false)
  OR coalesce(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END < 0, false)
  OR coalesce(CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END < 0, false)
  OR coalesce(CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END < 0, false)
  OR coalesce(CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END < 0, false)
  OR coalesce(abs(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END - CASE WHEN isnan(amount) THEN NULL ELSE amount END
      - CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END) > 0.001, false)
  OR coalesce(abs(CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END + CASE WHEN isnan(amount) THEN NULL ELSE amount END
      - CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END) > 0.001, false)
"""

SUSPICIOUS_FRAUD_ROWS_SQL = f"SELECT * FROM ({SUSPICIOUS_ROWS_SQL}) WHERE isFraud = 1"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"{c} IS NULL"


MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS missing_count FROM txns" for c in _SOURCE
)

DUPLICATE_ROWS_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS value FROM (SELECT {_CONTENT}, count(*) AS n FROM txns GROUP BY ALL)
"""

FLAG_SUMMARY_SQL = FLAGS_CTE + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{f}' AS flag_name, CAST(count(*) FILTER (WHERE {f}) AS BIGINT) AS flag_count, "
    f"CASE WHEN count(*) = 0 THEN 0 ELSE count(*) FILTER (WHERE {f}) / count(*) END AS flag_rate FROM f"
    for f in FLAG_NAMES
) + ")"

FLAGS_BY_TYPE_AND_FRAUD_SQL = FLAGS_CTE + f"""
SELECT type, isFraud, {", ".join(f"avg(CASE WHEN {f} THEN 1.0 ELSE 0.0 END) AS {f}" for f in FLAG_NAMES)}
FROM f WHERE type IS NOT NULL GROUP BY type, isFraud
"""

CLASS_BALANCE_SQL = """
SELECT isFraud, CAST(count(*) AS BIGINT) AS count, count(*) / sum(count(*)) OVER () AS rate FROM txns GROUP BY isFraud
"""

TYPE_RISK_SUMMARY_SQL = CLEAN + """
SELECT type, CAST(count(*) AS BIGINT) AS txn_count, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_count,
  avg(amount) AS avg_amount, quantile_cont(amount, 0.5) AS median_amount, count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate
FROM t WHERE type IS NOT NULL GROUP BY type
"""

_NUMERIC = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]

NUMERIC_RANGES_SQL = CLEAN + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{'double' if c in _DOUBLES else 'int'}' AS dtype, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max, CAST(avg({c}) AS DOUBLE) AS mean, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median FROM t"
    for c in _NUMERIC
) + ")"

VALUE_COUNTS_SQL = """
SELECT 'type' AS column, type AS value, CAST(count(*) AS BIGINT) AS count FROM txns GROUP BY type
UNION ALL SELECT 'isFraud', CAST(isFraud AS VARCHAR), CAST(count(*) AS BIGINT) FROM txns GROUP BY isFraud
UNION ALL SELECT 'isFlaggedFraud', CAST(isFlaggedFraud AS VARCHAR), CAST(count(*) AS BIGINT) FROM txns GROUP BY isFlaggedFraud
"""

TIME_COVERAGE_SQL = """
SELECT min(step) AS min_step, max(step) AS max_step, CAST(max(step) - min(step) + 1 AS INTEGER) AS hours,
  (max(step) - min(step) + 1) / 24.0 AS days FROM txns
"""

_TYPES = [("txn_id", "bigint")] + [(c, "double" if c in _DOUBLES else "string" if c in ("type", "nameOrig", "nameDest") else "int") for c in _SOURCE] + [("received_at", "timestamp")]
TABLE_STRUCTURE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, {i + 1} AS position, '{t}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE NOT {_missing(c)}) AS BIGINT) AS non_null_count, CAST(count(*) AS BIGINT) AS row_count FROM txns"
    for i, (c, t) in enumerate(_TYPES)
)

DEDUPE_TXNS_SQL = f"""
SELECT txn_id, {_CONTENT}, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY received_at, txn_id) AS rn FROM txns
) WHERE rn = 1
"""

CLEAN_TXNS_SQL = f"""
SELECT txn_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
  CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
  CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
  CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
  CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest, isFraud, isFlaggedFraud, received_at
FROM ({DEDUPE_TXNS_SQL})
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND nameOrig IS NOT NULL
  AND nameDest IS NOT NULL AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
  AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
"""

SCAN_HEAD_SQL = "SELECT * FROM txns ORDER BY received_at, txn_id LIMIT 10000"

QUALITY_AUDIT_SQL = f"""
WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS f FROM txns),
d AS ({DUPLICATE_ROWS_SQL})
SELECT 'row_count' AS metric, CAST(n AS DOUBLE) AS value FROM a UNION ALL
SELECT 'chunk_count', CAST(ceil(n / 250000.0) AS DOUBLE) FROM a UNION ALL
SELECT 'duplicate_rows', CAST(value AS DOUBLE) FROM d UNION ALL
SELECT 'fraud_count', CAST(f AS DOUBLE) FROM a UNION ALL
SELECT 'fraud_rate', CASE WHEN n = 0 THEN 0 ELSE f / n END FROM a
"""

_COUNTERS = FLAGS_CTE + """
, counts AS (
  SELECT 'rows' AS report, 'all' AS item, 'count' AS measure, CAST(count(*) AS DOUBLE) AS value FROM txns
  UNION ALL """ + " UNION ALL ".join(
    f"SELECT 'missing', '{c}', 'count', CAST(count(*) FILTER (WHERE {_missing(c)}) AS DOUBLE) FROM txns" for c in _SOURCE
) + " UNION ALL " + " UNION ALL ".join(
    f"SELECT 'flag', '{f}', 'count', CAST(count(*) FILTER (WHERE {f}) AS DOUBLE) FROM f" for f in FLAG_NAMES
) + """
  UNION ALL SELECT 'class', CAST(isFraud AS VARCHAR), 'count', CAST(count(*) AS DOUBLE) FROM txns GROUP BY isFraud
), types AS (
  SELECT type, CAST(count(*) AS DOUBLE) AS txn_count, CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) AS fraud_count,
    coalesce(sum(amount), 0) AS amount_sum
  FROM t WHERE type IS NOT NULL GROUP BY type
), total AS (SELECT value AS n FROM counts WHERE report = 'rows')
SELECT report, item, measure, value FROM counts
UNION ALL SELECT report, item, 'rate', CASE WHEN total.n = 0 THEN 0 ELSE value / total.n END FROM counts, total WHERE report IN ('flag', 'class')
UNION ALL SELECT 'type', type, 'txn_count', txn_count FROM types
UNION ALL SELECT 'type', type, 'fraud_count', fraud_count FROM types
UNION ALL SELECT 'type', type, 'amount_sum', amount_sum FROM types
UNION ALL SELECT 'type', type, 'fraud_rate', fraud_count / txn_count FROM types
UNION ALL SELECT 'type', type, 'avg_amount', amount_sum / txn_count FROM types
"""

MERGE_AUDIT_COUNTS_SQL = _COUNTERS

STREAM_QUALITY_AUDIT_SQL = _COUNTERS + f"""
UNION ALL SELECT 'duplicates', 'all', 'count', CAST(value AS DOUBLE) FROM ({DUPLICATE_ROWS_SQL})
"""
