"""Confusion counts and rates as aggregate and column expressions.

All counts of a model come from one aggregate (four ``count_if`` cells and a
row count), so a scored table is scanned once per evaluation and Spark can
combine partial counts map-side. Rates use ``try_divide``: a rate whose
denominator is zero is NULL rather than an error (ANSI mode) or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def confusion_aggregates(label: Column | str = "label",
                         prediction: Column | str = "prediction", rows: str | None = None) -> list[Column]:
    """``n, tn, fp, fn, tp`` for a binary label and a 0/1 prediction.

    ``n`` counts every evaluated row; a null prediction counts in ``n`` only.
    ``rows`` names a column with how many rows each one stands for.
    """
    y, p = _col(label), _col(prediction)

    def count(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(rows))), F.lit(0)) if rows else F.count_if(which)

    return [
        count(F.lit(True)).alias("n"),
        count((y == 0) & (p == 0)).alias("tn"),
        count((y == 0) & (p == 1)).alias("fp"),
        count((y == 1) & (p == 0)).alias("fn"),
        count((y == 1) & (p == 1)).alias("tp"),
    ]


def accuracy(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """(tp + tn) / (tn + fp + fn + tp)."""
    tn, fp, fn, tp = map(_col, (tn, fp, fn, tp))
    return F.try_divide(tp + tn, tn + fp + fn + tp)


def precision(fp="fp", tp="tp") -> Column:
    """tp / (tp + fp)."""
    fp, tp = _col(fp), _col(tp)
    return F.try_divide(tp, tp + fp)


def recall(fn="fn", tp="tp") -> Column:
    """tp / (tp + fn); also the true positive rate."""
    fn, tp = _col(fn), _col(tp)
    return F.try_divide(tp, tp + fn)


def specificity(tn="tn", fp="fp") -> Column:
    """tn / (tn + fp)."""
    tn, fp = _col(tn), _col(fp)
    return F.try_divide(tn, tn + fp)


def f1(fp="fp", fn="fn", tp="tp") -> Column:
    """2 tp / (2 tp + fp + fn), for the positive class only."""
    fp, fn, tp = _col(fp), _col(fn), _col(tp)
    return F.try_divide(2 * tp, 2 * tp + fp + fn)


def fpr(tn="tn", fp="fp") -> Column:
    """fp / (fp + tn). With no positive prediction the ROC point is (0, 0)."""
    tn, fp = _col(tn), _col(fp)
    return F.try_divide(fp, fp + tn)


def rate_columns(n: str = "n") -> list[Column]:
    """All rates, named, from columns ``n, tn, fp, fn, tp``."""
    return [
        F.try_divide(F.col("tp") + F.col("tn"), F.col(n)).alias("accuracy"),
        precision().alias("precision"),
        recall().alias("recall"),
        specificity().alias("specificity"),
        f1().alias("f1"),
        fpr().alias("fpr"),
        recall().alias("tpr"),
    ]
