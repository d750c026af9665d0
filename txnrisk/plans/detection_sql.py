"""Definition SQL (DuckDB, over a ``txns`` view) for the chronological splits."""

SPLIT_CUTS = """
WITH s AS (SELECT DISTINCT step FROM txns WHERE step IS NOT NULL),
r AS (SELECT step, row_number() OVER (ORDER BY step) - 1 AS i, count(*) OVER () AS n FROM s),
cuts AS (
  SELECT max(step) FILTER (WHERE i = least(CAST(floor(n * 0.7) AS BIGINT), n - 1)) AS train_cut,
         max(step) FILTER (WHERE i = least(CAST(floor(n * (0.7 + 0.15)) AS BIGINT), n - 1)) AS valid_cut
  FROM r
), labelled AS (
  SELECT txns.*, CASE WHEN step <= train_cut THEN 'train' WHEN step <= valid_cut THEN 'validation' ELSE 'test' END AS split
  FROM txns, cuts WHERE step IS NOT NULL
)"""

TIME_SPLIT_SQL = SPLIT_CUTS + " SELECT txn_id, received_at, step, split FROM labelled"


def _summary(names: list[str], label: str) -> str:
    values = ", ".join(f"('{n}')" for n in names)
    return SPLIT_CUTS + f""", x AS (SELECT {label} AS split, isFraud, step FROM labelled),
names(split) AS (VALUES {values})
SELECT names.split, CAST(count(x.step) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE x.isFraud = 1) AS BIGINT) AS fraud_count,
  min(x.step) AS min_step, max(x.step) AS max_step
FROM names LEFT JOIN x ON x.split = names.split GROUP BY names.split
"""


SPLIT_SUMMARY_SQL = _summary(["train", "validation", "test"], "split")
ANOMALY_SPLIT_SUMMARY_SQL = _summary(["fit", "test"], "CASE WHEN split = 'test' THEN 'test' ELSE 'fit' END")
