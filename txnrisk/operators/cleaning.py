"""Row-level preparation: NaN handling, exact-duplicate removal and required fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.expressions import nan_to_null
from txnrisk.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS, TXN_COLUMNS


def with_nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the floating columns (all double columns by default)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def dedupe_txns(txns: DataFrame, content_cols: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Keep the first row, by ``(received_at, txn_id)``, of each set equal in ``content_cols``.

    Grouping compares NULL equal to NULL and NaN equal to NaN. Partial aggregation keeps
    only one candidate per content per map task, so replays shrink before the shuffle.
    """
    content_cols = list(content_cols)
    others = [c for c in txns.columns if c not in content_cols]
    first = F.min(F.struct(F.col("received_at"), F.col("txn_id"), *[F.col(c) for c in others if c not in ("received_at", "txn_id")]))
    kept = txns.groupBy(*content_cols).agg(first.alias("_first"))
    return kept.select(*[F.col(f"_first.{c}").alias(c) if c in others else F.col(c) for c in txns.columns])


def require_columns(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing from input: {missing}")


def clean_txns(txns: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop exact duplicates, turn NaN into NULL, and drop rows missing a required field."""
    require_columns(txns, required)
    deduped = dedupe_txns(txns)
    cleaned = with_nan_as_null(deduped)
    return cleaned.dropna(subset=list(required)).select(*[c for c in TXN_COLUMNS if c in txns.columns])
