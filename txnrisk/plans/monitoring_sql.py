"""Definition SQL (DuckDB, over a ``txns`` view) for the monitoring jobs.

Each statement restates a report from its definition with plain GROUP BY and window
clauses; the tests run it on small tables and compare it with the Spark job.
``CLEAN`` turns NaN into NULL first, as the jobs do.
"""

CLEAN = """
WITH t AS (
  SELECT txn_id, step, type,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
    nameOrig,
    CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
    CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
    nameDest,
    CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
    CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
    isFraud, isFlaggedFraud, received_at
  FROM txns
)"""

OVERALL_SUMMARY_SQL = CLEAN + """
, a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS f, coalesce(sum(amount), 0) AS total,
    avg(amount) AS mean, quantile_cont(amount, 0.5) AS med, min(step) AS lo, max(step) AS hi
  FROM t
)
SELECT metric, value FROM (
  SELECT 'total_transactions' AS metric, CAST(n AS DOUBLE) AS value FROM a UNION ALL
  SELECT 'total_fraud_transactions', CAST(f AS DOUBLE) FROM a UNION ALL
  SELECT 'fraud_rate', CASE WHEN n = 0 THEN 0 ELSE f / n END FROM a UNION ALL
  SELECT 'total_amount', total FROM a UNION ALL
  SELECT 'average_amount', mean FROM a UNION ALL
  SELECT 'median_amount', med FROM a UNION ALL
  SELECT 'min_step', CAST(lo AS DOUBLE) FROM a UNION ALL
  SELECT 'max_step', CAST(hi AS DOUBLE) FROM a UNION ALL
  SELECT 'total_hours', CAST(hi AS DOUBLE) FROM a UNION ALL
  SELECT 'total_days_covered', CAST((hi - 1) // 24 + 1 AS DOUBLE) FROM a
)
"""

AMOUNT_DISTRIBUTION_SQL = CLEAN + """
SELECT statistic, value FROM (
  SELECT 'min' AS statistic, min(amount) AS value FROM t UNION ALL
  SELECT 'p01', quantile_cont(amount, 0.01) FROM t UNION ALL
  SELECT 'p05', quantile_cont(amount, 0.05) FROM t UNION ALL
  SELECT 'p25', quantile_cont(amount, 0.25) FROM t UNION ALL
  SELECT 'median', quantile_cont(amount, 0.5) FROM t UNION ALL
  SELECT 'p75', quantile_cont(amount, 0.75) FROM t UNION ALL
  SELECT 'p95', quantile_cont(amount, 0.95) FROM t UNION ALL
  SELECT 'p99', quantile_cont(amount, 0.99) FROM t UNION ALL
  SELECT 'max', max(amount) FROM t
)
"""

TYPE_SUMMARY_SQL = CLEAN + """
, g AS (
  SELECT type, count(*) AS txn_count, count(*) FILTER (WHERE isFraud = 1) AS fraud_count,
    coalesce(sum(amount), 0) AS total_amount, avg(amount) AS avg_amount,
    quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.95) AS q95_amount,
    quantile_cont(amount, 0.99) AS q99_amount
  FROM t WHERE type IS NOT NULL GROUP BY type
)
SELECT type, CAST(txn_count AS BIGINT) AS txn_count, CAST(fraud_count AS BIGINT) AS fraud_count, total_amount,
  avg_amount, median_amount, q95_amount, q99_amount, fraud_count / txn_count AS fraud_rate,
  CASE WHEN sum(txn_count) OVER () = 0 THEN 0 ELSE txn_count / sum(txn_count) OVER () END AS share_of_all_txns,
  CASE WHEN sum(total_amount) OVER () = 0 THEN 0 ELSE total_amount / sum(total_amount) OVER () END AS share_of_all_amount,
  CASE WHEN sum(fraud_count) OVER () = 0 THEN 0 ELSE fraud_count / sum(fraud_count) OVER () END AS share_of_all_fraud
FROM g
"""

AMOUNT_BY_FRAUD_SQL = CLEAN + """
SELECT CASE WHEN isFraud = 1 THEN 'Fraud' ELSE 'Non-Fraud' END AS fraud_label, CAST(count(*) AS BIGINT) AS txn_count,
  avg(amount) AS avg_amount, quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.95) AS q95_amount,
  quantile_cont(amount, 0.99) AS q99_amount, coalesce(sum(amount), 0) AS total_amount
FROM t GROUP BY 1
"""

FRAUD_PROFILE_SQL = CLEAN + """
SELECT CASE WHEN isFraud = 1 THEN 'Fraud' ELSE 'Non-Fraud' END AS fraud_label, CAST(count(*) AS BIGINT) AS txn_count,
  avg(amount) AS avg_amount, quantile_cont(amount, 0.5) AS median_amount,
  avg(oldbalanceOrg) AS avg_oldbalanceOrg, avg(newbalanceOrig) AS avg_newbalanceOrig,
  avg(oldbalanceDest) AS avg_oldbalanceDest, avg(newbalanceDest) AS avg_newbalanceDest,
  quantile_cont(oldbalanceOrg, 0.5) AS median_oldbalanceOrg, quantile_cont(newbalanceOrig, 0.5) AS median_newbalanceOrig,
  quantile_cont(oldbalanceDest, 0.5) AS median_oldbalanceDest, quantile_cont(newbalanceDest, 0.5) AS median_newbalanceDest,
  avg(step) AS avg_step, quantile_cont(step, 0.5) AS median_step
FROM t GROUP BY 1
"""

FLAG_VS_ACTUAL_COUNTS_SQL = """
SELECT CAST(isFlaggedFraud AS VARCHAR) AS isFlaggedFraud,
  CAST(count(*) FILTER (WHERE isFraud = 0) AS BIGINT) AS "0", CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS "1",
  CAST(count(*) AS BIGINT) AS "All"
FROM txns GROUP BY isFlaggedFraud
UNION ALL
SELECT 'All', CAST(count(*) FILTER (WHERE isFraud = 0) AS BIGINT), CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT),
  CAST(count(*) AS BIGINT)
FROM txns
"""

FRAUD_SHARE_BY_TYPE_SQL = """
SELECT type, avg(CASE WHEN isFraud = 0 THEN 1.0 ELSE 0.0 END) AS "0", avg(CASE WHEN isFraud = 1 THEN 1.0 ELSE 0.0 END) AS "1"
FROM txns WHERE type IS NOT NULL GROUP BY type
UNION ALL
SELECT 'All', avg(CASE WHEN isFraud = 0 THEN 1.0 ELSE 0.0 END), avg(CASE WHEN isFraud = 1 THEN 1.0 ELSE 0.0 END)
FROM txns WHERE type IS NOT NULL
"""

FLAG_EVALUATION_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS tp,
    count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud IS DISTINCT FROM 1) AS fp,
    count(*) FILTER (WHERE isFlaggedFraud IS DISTINCT FROM 1 AND isFraud = 1) AS fn,
    count(*) FILTER (WHERE isFlaggedFraud IS DISTINCT FROM 1 AND isFraud IS DISTINCT FROM 1) AS tn
  FROM txns
)
SELECT metric, value FROM (
  SELECT 'true_positives' AS metric, CAST(tp AS DOUBLE) AS value FROM c UNION ALL
  SELECT 'false_positives', CAST(fp AS DOUBLE) FROM c UNION ALL
  SELECT 'false_negatives', CAST(fn AS DOUBLE) FROM c UNION ALL
  SELECT 'true_negatives', CAST(tn AS DOUBLE) FROM c UNION ALL
  SELECT 'precision', CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END FROM c UNION ALL
  SELECT 'recall', CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END FROM c UNION ALL
  SELECT 'false_positive_rate', CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END FROM c UNION ALL
  SELECT 'alert_rate', CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + fp) / (tp + fp + fn + tn) END FROM c
)
"""

FLAGGED_VS_ACTUAL_BY_TYPE_SQL = """
SELECT type, CAST(count(*) AS BIGINT) AS txn_count, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_count,
  CAST(count(*) FILTER (WHERE isFlaggedFraud = 1) AS BIGINT) AS flagged_count,
  count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate,
  count(*) FILTER (WHERE isFlaggedFraud = 1) / count(*) AS flag_rate
FROM txns WHERE type IS NOT NULL GROUP BY type
"""


def _account_sql(account: str, total: str) -> str:
    return CLEAN + f"""
SELECT {account}, CAST(count(*) AS BIGINT) AS txn_count, coalesce(sum(amount), 0) AS {total}, avg(amount) AS avg_amount,
  CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_count, min(step) AS first_step, max(step) AS last_step,
  count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate, max(step) - min(step) AS active_span_steps
FROM t WHERE {account} IS NOT NULL GROUP BY {account}
"""


ORIGIN_ACCOUNT_SUMMARY_SQL = _account_sql("nameOrig", "total_sent")
DESTINATION_ACCOUNT_SUMMARY_SQL = _account_sql("nameDest", "total_received")


def _top_accounts_sql(order_sender: str, order_receiver: str) -> str:
    return f"""
WITH s AS ({ORIGIN_ACCOUNT_SUMMARY_SQL}), r AS ({DESTINATION_ACCOUNT_SUMMARY_SQL})
SELECT * FROM (
  SELECT 'sender' AS role, CAST(row_number() OVER (ORDER BY {order_sender}) AS INTEGER) AS rank, nameOrig AS account,
    txn_count, fraud_count, total_sent AS total_amount FROM s
  UNION ALL
  SELECT 'receiver', CAST(row_number() OVER (ORDER BY {order_receiver}) AS INTEGER), nameDest, txn_count, fraud_count,
    total_received FROM r
) WHERE rank <= 20
"""


TOP_FRAUD_ACCOUNTS_SQL = _top_accounts_sql(
    "fraud_count DESC, txn_count DESC, nameOrig", "fraud_count DESC, txn_count DESC, nameDest"
)
TOP_ACTIVE_ACCOUNTS_SQL = _top_accounts_sql(
    "txn_count DESC, total_sent DESC, nameOrig", "txn_count DESC, total_received DESC, nameDest"
)


def _type_monitoring_sql(period: str) -> str:
    expr = "step" if period == "hour" else "CAST((step - 1) // 24 AS INTEGER)"
    return CLEAN + f"""
SELECT {expr} AS {period}, type, CAST(count(*) AS BIGINT) AS txn_count,
  CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_count, coalesce(sum(amount), 0) AS total_amount,
  count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate
FROM t WHERE step IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2
"""


HOURLY_TYPE_MONITORING_SQL = _type_monitoring_sql("hour")
DAILY_TYPE_MONITORING_SQL = _type_monitoring_sql("day")


def _period_totals_sql(period: str) -> str:
    expr = "step" if period == "hour" else "CAST((step - 1) // 24 AS INTEGER)"
    return CLEAN + f"""
, p AS (
  SELECT {expr} AS {period}, CAST(count(*) AS BIGINT) AS txn_count, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_count,
    coalesce(sum(amount), 0) AS total_amount, avg(amount) AS avg_amount,
    coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0) AS fraud_amount
  FROM t WHERE step IS NOT NULL GROUP BY 1
), q AS (
  SELECT *, fraud_count / txn_count AS fraud_rate,
    CASE WHEN total_amount = 0 THEN 0 ELSE fraud_amount / total_amount END AS fraud_amount_share
  FROM p
)"""


HOURLY_MONITORING_SQL = _period_totals_sql("hour") + """
, r AS (
  SELECT *,
    avg(txn_count) OVER w AS txn_count_roll_mean_24, avg(fraud_count) OVER w AS fraud_count_roll_mean_24,
    avg(fraud_rate) OVER w AS fraud_rate_roll_mean_24, coalesce(stddev_samp(fraud_rate) OVER w, 0) AS fraud_rate_roll_std_24,
    avg(avg_amount) OVER w AS avg_amount_roll_mean_24, coalesce(stddev_samp(fraud_count) OVER w, 0) AS count_std
  FROM q WINDOW w AS (ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
), z AS (
  SELECT *, CASE WHEN fraud_rate_roll_std_24 = 0 THEN 0
    ELSE (fraud_rate - fraud_rate_roll_mean_24) / fraud_rate_roll_std_24 END AS fraud_rate_zscore_like
  FROM r
)
SELECT hour, txn_count, fraud_count, total_amount, avg_amount, fraud_amount, fraud_rate, fraud_amount_share,
  txn_count_roll_mean_24, fraud_count_roll_mean_24, fraud_rate_roll_mean_24, fraud_rate_roll_std_24,
  avg_amount_roll_mean_24, fraud_rate_zscore_like,
  coalesce(fraud_count > fraud_count_roll_mean_24 + 3 * count_std, false) AS fraud_count_spike_flag,
  coalesce(fraud_rate_zscore_like > 3, false) AS fraud_rate_spike_flag
FROM z
"""

DAILY_MONITORING_SQL = _period_totals_sql("day") + """
, r AS (
  SELECT *,
    avg(txn_count) OVER w AS txn_count_roll_mean_7, avg(fraud_count) OVER w AS fraud_count_roll_mean_7,
    avg(fraud_rate) OVER w AS fraud_rate_roll_mean_7, coalesce(stddev_samp(fraud_rate) OVER w, 0) AS fraud_rate_roll_std_7
  FROM q WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), z AS (
  SELECT *, CASE WHEN fraud_rate_roll_std_7 = 0 THEN 0
    ELSE (fraud_rate - fraud_rate_roll_mean_7) / fraud_rate_roll_std_7 END AS fraud_rate_zscore_like
  FROM r
)
SELECT day, txn_count, fraud_count, total_amount, avg_amount, fraud_amount, fraud_rate, fraud_amount_share,
  txn_count_roll_mean_7, fraud_count_roll_mean_7, fraud_rate_roll_mean_7, fraud_rate_roll_std_7, fraud_rate_zscore_like,
  coalesce(fraud_rate_zscore_like > 3, false) AS fraud_rate_spike_flag
FROM z
"""

DAILY_MONITORING_PRIOR_FRAME_SQL = _period_totals_sql("day") + """
, r AS (
  SELECT day, txn_count, fraud_count, fraud_rate,
    avg(fraud_rate) OVER w AS prior_rate_mean_7, stddev_samp(fraud_rate) OVER w AS prior_rate_std_7
  FROM q WINDOW w AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN prior_rate_std_7 <> 0 THEN (fraud_rate - prior_rate_mean_7) / prior_rate_std_7 END AS fraud_rate_zscore_prior,
  coalesce(CASE WHEN prior_rate_std_7 <> 0 THEN (fraud_rate - prior_rate_mean_7) / prior_rate_std_7 END > 3, false) AS fraud_rate_spike_flag
FROM r
"""

SPIKE_PERIODS_SQL = f"""
SELECT hour, txn_count, fraud_count, fraud_rate, fraud_rate_zscore_like, fraud_count_spike_flag, fraud_rate_spike_flag
FROM ({HOURLY_MONITORING_SQL}) WHERE fraud_rate_spike_flag OR fraud_count_spike_flag
"""

LOG_AMOUNT_HISTOGRAM_SQL = CLEAN + """
, x AS (
  SELECT CASE WHEN isFraud = 1 THEN 'Fraud' ELSE 'Non-Fraud' END AS fraud_label, ln(1 + amount) AS x
  FROM t WHERE isFraud IN (0, 1) AND amount IS NOT NULL AND amount > -1
), b AS (
  SELECT fraud_label, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM x GROUP BY fraud_label
), w AS (SELECT fraud_label, lo, (hi - lo) / 50 AS width FROM b),
bins AS (SELECT w.*, unnest(range(1, 51)) AS bin FROM w),
c AS (
  SELECT x.fraud_label, CAST(least(floor((x.x - w.lo) / w.width) + 1, 50) AS INTEGER) AS bin, count(*) AS n
  FROM x JOIN w ON x.fraud_label = w.fraud_label GROUP BY 1, 2
)
SELECT bins.fraud_label, CAST(bins.bin AS INTEGER) AS bin, bins.lo + (bins.bin - 1) * bins.width AS bin_low,
  bins.lo + bins.bin * bins.width AS bin_high, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM bins LEFT JOIN c ON bins.fraud_label = c.fraud_label AND bins.bin = c.bin
"""

MONITORING_REPORT_SQL = OVERALL_SUMMARY_SQL

STREAM_HOURLY_TOTALS_SQL = CLEAN + """
SELECT step, CAST(count(*) AS BIGINT) AS txn_count, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_count,
  coalesce(sum(amount), 0) AS total_amount, coalesce(sum(amount) FILTER (WHERE isFraud = 1), 0) AS fraud_amount
FROM t WHERE step IS NOT NULL GROUP BY step
"""

STREAM_HOURLY_TOTALS_LATE_CUTOFF_SQL = CLEAN + """
, o AS (
  SELECT *, received_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' + to_hours(step + 24) AS on_time FROM t WHERE step IS NOT NULL
)
SELECT step, CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS txn_count,
  CAST(count(*) FILTER (WHERE on_time AND isFraud = 1) AS BIGINT) AS fraud_count,
  coalesce(sum(amount) FILTER (WHERE on_time), 0) AS total_amount,
  coalesce(sum(amount) FILTER (WHERE on_time AND isFraud = 1), 0) AS fraud_amount,
  CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_dropped
FROM o GROUP BY step
"""

STREAM_RULE_ALERTS_SQL = """
SELECT txn_id, step, type, amount, nameOrig, nameDest, isFraud, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at) AS rn FROM txns WHERE isFlaggedFraud = 1
) WHERE rn = 1
"""

RULE_BY_AMOUNT_BAND_SQL = CLEAN + """
, b AS (
  SELECT CASE WHEN amount > 0 THEN CAST(floor(log10(amount)) AS INTEGER) ELSE -1000 END AS band, isFraud, isFlaggedFraud
  FROM t WHERE amount IS NOT NULL
)
SELECT band, CASE WHEN band <> -1000 THEN pow(10.0, band) END AS band_low,
  CASE WHEN band <> -1000 THEN pow(10.0, band + 1) END AS band_high,
  CAST(count(*) AS BIGINT) AS txn_count, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_count,
  CAST(count(*) FILTER (WHERE isFlaggedFraud = 1) AS BIGINT) AS flagged_count,
  CAST(count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS BIGINT) AS true_positives,
  CASE WHEN count(*) FILTER (WHERE isFlaggedFraud = 1) = 0 THEN 0
    ELSE count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) / count(*) FILTER (WHERE isFlaggedFraud = 1) END AS precision,
  CASE WHEN count(*) FILTER (WHERE isFraud = 1) = 0 THEN 0
    ELSE count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) / count(*) FILTER (WHERE isFraud = 1) END AS recall
FROM b GROUP BY band
"""
