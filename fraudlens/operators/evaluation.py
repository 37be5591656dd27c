"""Evaluation of hard 0/1 predictions against a binary label.

Every metric of a model comes from a single aggregate over the scored rows;
``metrics_by`` evaluates several models in the same pass, either grouped by
a model column or over several prediction columns side by side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.rates import confusion_aggregates, rate_columns


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``tn, fp, fn, tp`` (0 when empty)."""
    return scored.agg(*confusion_aggregates(label, prediction)).drop("n")


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows ``actual, predicted, n``; empty cells are 0; other values left out."""
    wide = scored.agg(*confusion_aggregates(label, prediction))
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
             for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    return wide.select(F.inline(F.array(*cells)))


def metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
            by: Sequence[str] = (), rows: str | None = None) -> DataFrame:
    """``[by...], n, tn, fp, fn, tp`` and every rate, one row per ``by`` group.

    ``rows`` names a column with how many rows each one stands for.
    """
    aggs = confusion_aggregates(label, prediction, rows)
    counted = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return counted.select(*by, "n", "tn", "fp", "fn", "tp", *rate_columns())


def metrics_by(scored: DataFrame, predictions: Mapping[str, Column | str], label: str = "label",
               model_col: str = "model") -> DataFrame:
    """One row per named prediction column, all from one aggregate pass."""
    aggs = []
    for i, (_, pred) in enumerate(predictions.items()):
        for name, a in zip(("n", "tn", "fp", "fn", "tp"), confusion_aggregates(label, pred)):
            aggs.append(a.alias(f"{name}_{i}"))
    wide = scored.agg(*aggs)
    rows = [
        F.struct(F.lit(model).alias(model_col), *[F.col(f"{c}_{i}").alias(c) for c in ("n", "tn", "fp", "fn", "tp")])
        for i, model in enumerate(predictions)
    ]
    return wide.select(F.inline(F.array(*rows))).select(model_col, "n", "tn", "fp", "fn", "tp", *rate_columns())


def single_rate(scored: DataFrame, rate: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with one named rate column."""
    return metrics(scored, label, prediction).select(rate)
