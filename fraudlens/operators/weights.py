"""Balanced class weights for an imbalanced label.

A class's weight is ``n / (k * n_c)`` over the rows it is computed on (``k``
classes), so each class carries the same total weight. The counts come from
one aggregate with one row per class; the weights are then applied as a
literal CASE expression, so weighting a table needs no join at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S


@dataclass(frozen=True)
class ClassWeights:
    """Per-class row counts and balanced weights."""

    counts: dict[int, int]
    weights: dict[int, float]

    @property
    def total(self) -> int:
        return sum(self.counts.values())

    def expr(self, label: str = S.LABEL) -> Column:
        """The weight of each row's class (NULL for a class not seen here)."""
        out = None
        for cls, w in self.weights.items():
            cond = F.col(label) == F.lit(cls)
            out = F.when(cond, F.lit(w)) if out is None else out.when(cond, F.lit(w))
        return out

    def to_df(self, spark: SparkSession, label: str = "label") -> DataFrame:
        rows = [(cls, self.counts[cls], self.weights[cls]) for cls in sorted(self.weights)]
        return spark.createDataFrame(rows, f"{label} int, n bigint, weight double")


def class_weights(train: DataFrame, label: str = S.LABEL, classes: Sequence[int] = (0, 1)) -> ClassWeights:
    """Balanced weights from ``train``; fails clearly when a class is absent."""
    found = {int(r[0]): int(r[1]) for r in
             train.where(F.col(label).isin(list(classes))).groupBy(label).agg(F.count(F.lit(1))).collect()}
    missing = [c for c in classes if found.get(c, 0) == 0]
    if missing:
        raise ValueError(f"class weights need rows of every class; no training rows with {label} in {missing}")
    total = sum(found[c] for c in classes)
    weights = {c: total / (len(classes) * found[c]) for c in classes}
    return ClassWeights({c: found[c] for c in classes}, weights)


def with_class_weights(df: DataFrame, weights: ClassWeights, label: str = S.LABEL,
                       out: str = "weight") -> DataFrame:
    """Add ``out``: the balanced weight of each row's class."""
    return df.withColumn(out, weights.expr(label))
