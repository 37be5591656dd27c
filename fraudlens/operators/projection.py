"""Projections and filters: pure per-row operators, no shuffle.

Each returns a lazy DataFrame; Catalyst folds the projections into the scan
so only the referenced columns are read, and pushes the filters down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S


def drop_columns(df: DataFrame, cols: Sequence[str] = tuple(S.UNUSED_COLUMNS)) -> DataFrame:
    """Remove columns (by default the hour and both account ids)."""
    return df.drop(*cols)


def rename_label(df: DataFrame, old: str = S.LABEL, new: str = "label") -> DataFrame:
    """Rename the label column, keeping column order and values."""
    if old not in df.columns:
        raise ValueError(f"label column {old!r} not found in {df.columns}")
    return df.withColumnRenamed(old, new)


def default_features(df: DataFrame, label: str, key: str | None = S.KEY,
                     exclude: Sequence[str] = (S.INGEST_TS,)) -> list[str]:
    """Every column except the key, the label, a weight and ``exclude``."""
    skip = {label, key, "weight", *exclude}
    return [c for c in df.columns if c not in skip]


def select_features_label(df: DataFrame, label: str = S.LABEL,
                          features: Sequence[str] | None = None,
                          key: str | None = S.KEY,
                          label_out: str = "label") -> DataFrame:
    """Project the key, the features in order, and the label as ``label_out``.

    Features default to every column other than the key, the label, a
    ``weight`` column and the ingest timestamp; the label and key are refused
    as features.
    """
    feats = list(features) if features is not None else default_features(df, label, key)
    clash = {label, key, label_out} & set(feats)
    if clash:
        raise ValueError(f"features may not include the key or label: {sorted(clash)}")
    cols = ([F.col(key)] if key else []) + [F.col(c) for c in feats]
    return df.select(*cols, F.col(label).alias(label_out))


def filter_positive(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Rows whose label is 1 (the pushed-down filter reaches the scan)."""
    return df.where(F.col(label) == 1)


def is_missing(df: DataFrame, column: str):
    """NULL, or NaN for floating-point columns."""
    dtype = dict(df.dtypes)[column]
    c = F.col(column)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_features(df: DataFrame, cols: Sequence[str] = tuple(S.MONEY_COLUMNS)):
    """True when none of ``cols`` is NULL or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.coalesce(is_missing(df, c), F.lit(True))
    return cond
