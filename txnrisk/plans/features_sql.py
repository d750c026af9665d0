"""Definition SQL (DuckDB, over ``txns`` and ``risk_periods`` views) for the feature jobs.

The feature statements use plain windows over each account's whole history, the
definition the segmented Spark scan must reproduce.
"""

MODEL_FEATURES_SQL = """
WITH t AS (
  SELECT *,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
    CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS obo,
    CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS nbo,
    nameOrig IS NOT NULL AND step IS NOT NULL AS s_ok,
    nameDest IS NOT NULL AND step IS NOT NULL AS d_ok
  FROM txns
), steps AS (
  SELECT nameOrig, step, count(*) AS n, coalesce(sum(amt), 0) AS s
  FROM t WHERE s_ok GROUP BY nameOrig, step
), vel AS (
  SELECT nameOrig, step,
    sum(n) OVER (PARTITION BY nameOrig ORDER BY step ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS c1,
    sum(s) OVER (PARTITION BY nameOrig ORDER BY step ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS a1,
    sum(n) OVER (PARTITION BY nameOrig ORDER BY step ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS c6,
    sum(s) OVER (PARTITION BY nameOrig ORDER BY step ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS a6,
    sum(n) OVER (PARTITION BY nameOrig ORDER BY step ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS c24,
    sum(s) OVER (PARTITION BY nameOrig ORDER BY step ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS a24
  FROM steps
), s AS (
  SELECT t.*,
    CASE WHEN s_ok THEN row_number() OVER ws - 1 END AS orig_txn_count_prior,
    CASE WHEN s_ok THEN coalesce(sum(amt) OVER (ws ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS orig_amount_prior_sum,
    CASE WHEN s_ok THEN lag(step) OVER ws END AS orig_prev_step,
    CASE WHEN s_ok THEN lag(amt) OVER ws END AS orig_prev_amount
  FROM t
  WINDOW ws AS (PARTITION BY s_ok, nameOrig ORDER BY step, txn_id, received_at, type NULLS FIRST, amount NULLS FIRST, nameOrig NULLS FIRST, oldbalanceOrg NULLS FIRST, newbalanceOrig NULLS FIRST, nameDest NULLS FIRST, oldbalanceDest NULLS FIRST, newbalanceDest NULLS FIRST, isFraud NULLS FIRST, isFlaggedFraud NULLS FIRST)
), d AS (
  SELECT s.*,
    CASE WHEN d_ok THEN row_number() OVER wd - 1 END AS dest_txn_count_prior,
    CASE WHEN d_ok THEN coalesce(sum(amt) OVER (wd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS dest_amount_prior_sum,
    CASE WHEN d_ok THEN lag(step) OVER wd END AS dest_prev_step
  FROM s
  WINDOW wd AS (PARTITION BY d_ok, nameDest ORDER BY step, txn_id, received_at, type NULLS FIRST, amount NULLS FIRST, nameOrig NULLS FIRST, oldbalanceOrg NULLS FIRST, newbalanceOrig NULLS FIRST, nameDest NULLS FIRST, oldbalanceDest NULLS FIRST, newbalanceDest NULLS FIRST, isFraud NULLS FIRST, isFlaggedFraud NULLS FIRST, orig_txn_count_prior)
), r AS (
  SELECT d.*,
    CASE WHEN orig_txn_count_prior > 0 THEN orig_amount_prior_sum / orig_txn_count_prior END AS orig_avg_amount_prior,
    CASE WHEN dest_txn_count_prior > 0 THEN dest_amount_prior_sum / dest_txn_count_prior END AS dest_avg_amount_prior
  FROM d
)
SELECT r.txn_id, r.step, r.type, r.amount, r.nameOrig, r.oldbalanceOrg, r.newbalanceOrig, r.nameDest,
  r.oldbalanceDest, r.newbalanceDest, r.isFraud, r.isFlaggedFraud, r.received_at,
  CAST(((r.step - 1) % 24 + 24) % 24 + 1 AS INTEGER) AS hour,
  CAST(floor((r.step - 1) / 24) AS INTEGER) AS day,
  CASE WHEN r.type = 'TRANSFER' THEN 1 ELSE 0 END AS is_transfer,
  CASE WHEN r.type = 'CASH_OUT' THEN 1 ELSE 0 END AS is_cash_out,
  CAST(orig_txn_count_prior AS BIGINT) AS orig_txn_count_prior, orig_amount_prior_sum, orig_avg_amount_prior,
  orig_prev_step, CAST(r.step - orig_prev_step AS INTEGER) AS orig_time_since_prev, orig_prev_amount,
  CASE WHEN obo <> 0 THEN amt / obo END AS orig_amount_to_oldbalance_ratio,
  obo - nbo AS orig_balance_drop,
  CASE WHEN obo <> 0 THEN (obo - nbo) / obo END AS orig_balance_drop_ratio,
  CASE WHEN orig_avg_amount_prior <> 0 THEN amt / orig_avg_amount_prior END AS orig_amount_vs_prior_avg,
  CAST(dest_txn_count_prior AS BIGINT) AS dest_txn_count_prior, dest_amount_prior_sum, dest_avg_amount_prior,
  dest_prev_step, CAST(r.step - dest_prev_step AS INTEGER) AS dest_time_since_prev,
  CASE WHEN dest_avg_amount_prior <> 0 THEN amt / dest_avg_amount_prior END AS amount_vs_dest_prior_avg,
  CAST(CASE WHEN s_ok THEN c1 END AS BIGINT) AS orig_txn_count_last_1, CASE WHEN s_ok THEN a1 END AS orig_amount_sum_last_1,
  CAST(CASE WHEN s_ok THEN c6 END AS BIGINT) AS orig_txn_count_last_6, CASE WHEN s_ok THEN a6 END AS orig_amount_sum_last_6,
  CAST(CASE WHEN s_ok THEN c24 END AS BIGINT) AS orig_txn_count_last_24, CASE WHEN s_ok THEN a24 END AS orig_amount_sum_last_24
FROM r LEFT JOIN vel ON r.nameOrig = vel.nameOrig AND r.step = vel.step
"""


_OUT = MODEL_FEATURES_SQL

SENDER_HISTORY_SQL = f"""
SELECT txn_id, received_at, step, nameOrig, orig_txn_count_prior, orig_amount_prior_sum, orig_avg_amount_prior,
  orig_prev_step, orig_time_since_prev, orig_prev_amount FROM ({_OUT})
"""

DESTINATION_HISTORY_SQL = f"""
SELECT txn_id, received_at, step, nameDest, amount, dest_txn_count_prior, dest_amount_prior_sum, dest_avg_amount_prior,
  dest_prev_step, dest_time_since_prev, amount_vs_dest_prior_avg FROM ({_OUT})
"""

SENDER_VELOCITY_SQL = f"""
SELECT txn_id, received_at, step, nameOrig, orig_txn_count_last_1, orig_amount_sum_last_1, orig_txn_count_last_6,
  orig_amount_sum_last_6, orig_txn_count_last_24, orig_amount_sum_last_24 FROM ({_OUT})
"""

REPEAT_ACCOUNT_ROWS_SQL = f"""
SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
  isFraud, isFlaggedFraud, received_at, repeat_sender, repeat_receiver FROM (
  SELECT *, coalesce(orig_txn_count_prior > 0, false) AS repeat_sender,
    coalesce(dest_txn_count_prior > 0, false) AS repeat_receiver FROM ({_OUT})
) WHERE repeat_sender OR repeat_receiver
"""

SENDER_VELOCITY_CLOCK_SQL = """
WITH t AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM txns),
s AS (SELECT nameOrig, step, count(*) AS n, coalesce(sum(amt), 0) AS a FROM t
      WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig, step),
v AS (
  SELECT nameOrig, step,
    coalesce(sum(n) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS c1,
    coalesce(sum(a) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS a1,
    coalesce(sum(n) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS c6,
    coalesce(sum(a) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS a6,
    coalesce(sum(n) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS c24,
    coalesce(sum(a) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS a24
  FROM s
)
SELECT t.txn_id, t.received_at, t.step, t.nameOrig,
  CAST(v.c1 AS BIGINT) AS orig_txn_count_prev_1h, v.a1 AS orig_amount_sum_prev_1h,
  CAST(v.c6 AS BIGINT) AS orig_txn_count_prev_6h, v.a6 AS orig_amount_sum_prev_6h,
  CAST(v.c24 AS BIGINT) AS orig_txn_count_prev_24h, v.a24 AS orig_amount_sum_prev_24h
FROM t LEFT JOIN v ON t.nameOrig = v.nameOrig AND t.step = v.step
"""

_FEATURE_NAMES = ["orig_txn_count_prior", "orig_amount_prior_sum", "orig_avg_amount_prior", "orig_prev_step",
                  "orig_time_since_prev", "orig_prev_amount", "orig_amount_to_oldbalance_ratio", "orig_balance_drop",
                  "orig_balance_drop_ratio", "orig_amount_vs_prior_avg", "dest_txn_count_prior", "dest_amount_prior_sum",
                  "dest_avg_amount_prior", "dest_prev_step", "dest_time_since_prev", "amount_vs_dest_prior_avg",
                  "orig_txn_count_last_1", "orig_amount_sum_last_1", "orig_txn_count_last_6", "orig_amount_sum_last_6",
                  "orig_txn_count_last_24", "orig_amount_sum_last_24"]

FEATURE_HEALTH_SQL = f"WITH m AS ({_OUT}) SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature_name, CASE WHEN count(*) = 0 THEN 0 ELSE count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) / count(*) END AS null_rate, "
    f"CAST(count(*) FILTER (WHERE abs(CAST({c} AS DOUBLE)) = 'inf'::DOUBLE) AS BIGINT) AS infinite_count FROM m"
    for c in _FEATURE_NAMES
) + ")"

PERIOD_CONTEXT_SQL = """
WITH cur AS (
  SELECT period_kind, period_value, risk_level FROM (
    SELECT *, row_number() OVER (PARTITION BY period_kind, period_value ORDER BY updated_at DESC, period_id DESC) AS rn
    FROM risk_periods) WHERE rn = 1
)
SELECT t.txn_id, t.received_at, t.step, CAST((t.step - 1) // 24 AS INTEGER) AS day,
  s.risk_level AS step_risk_level, d.risk_level AS day_risk_level
FROM txns t
LEFT JOIN cur s ON s.period_kind = 'step' AND s.period_value = t.step
LEFT JOIN cur d ON d.period_kind = 'day' AND d.period_value = (t.step - 1) // 24
"""

MULE_ACCOUNTS_SQL = """
WITH t AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt FROM txns),
i AS (
  SELECT nameDest AS account, count(*) AS fraud_transfers_in, count(DISTINCT nameOrig) AS distinct_fraud_senders, coalesce(sum(amt), 0) AS fraud_amount_in,
    min(step) AS first_fraud_in_step
  FROM t WHERE type = 'TRANSFER' AND isFraud = 1 AND nameDest IS NOT NULL GROUP BY nameDest
), c AS (
  SELECT i.account, count(*) AS cash_outs_after, coalesce(sum(t.amt), 0) AS cash_out_amount_after,
    count(*) FILTER (WHERE t.isFraud = 1) AS fraud_cash_outs_after, min(t.step) AS first_cash_out_step
  FROM i JOIN t ON t.nameOrig = i.account AND t.type = 'CASH_OUT' AND t.step >= i.first_fraud_in_step
  GROUP BY i.account
)
SELECT i.account, CAST(i.fraud_transfers_in AS BIGINT) AS fraud_transfers_in, CAST(i.distinct_fraud_senders AS BIGINT) AS distinct_fraud_senders, i.fraud_amount_in, i.first_fraud_in_step,
  CAST(coalesce(c.cash_outs_after, 0) AS BIGINT) AS cash_outs_after,
  CAST(coalesce(c.fraud_cash_outs_after, 0) AS BIGINT) AS fraud_cash_outs_after,
  coalesce(c.cash_out_amount_after, 0) AS cash_out_amount_after, c.first_cash_out_step,
  CASE WHEN i.fraud_amount_in <> 0 THEN coalesce(c.cash_out_amount_after, 0) / i.fraud_amount_in END AS pass_through_ratio
FROM i JOIN c ON i.account = c.account
"""
