"""Definition SQL (DuckDB, over ``txns`` and ``txn_lines`` views) for the ingestion jobs."""

ROW_COUNT_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS line_count, CAST(count(*) - 1 AS BIGINT) AS row_count
FROM txn_lines GROUP BY file_name
"""

LATEST_TXN_VERSIONS_SQL = """
SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
  isFraud, isFlaggedFraud, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, step DESC NULLS LAST,
  type DESC NULLS LAST, amount DESC NULLS LAST, nameOrig DESC NULLS LAST, oldbalanceOrg DESC NULLS LAST,
  newbalanceOrig DESC NULLS LAST, nameDest DESC NULLS LAST, oldbalanceDest DESC NULLS LAST,
  newbalanceDest DESC NULLS LAST, isFraud DESC NULLS LAST, isFlaggedFraud DESC NULLS LAST) AS rn FROM txns) WHERE rn = 1
"""
