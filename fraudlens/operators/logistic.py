"""Penalised, class-weighted logistic regression by distributed, damped Newton steps.

Minimises ``C * sum(w * logloss) + l1_share * sum|b| + (1 - l1_share) / 2 * sum(b^2)``
on unscaled features, with an unpenalised intercept.

Any number of settings is fitted together. Each iteration is one pass over the
rows: every task reduces its Arrow batches with NumPy to the loss, gradient and
Hessian of all unfinished settings, and Spark adds these sums. Their size depends
on the number of features and settings, never on the number of rows. The driver
then solves each setting's penalised quadratic and proposes the next point. A point
that does not lower the objective is rejected and the next step is damped more.

Inside the solver, features are centred and scaled and the penalty is scaled back
with them, so money columns of very different sizes do not spoil the arithmetic. A
fit ends only when the undamped quadratic promises no further gain; a fit that
does not get there raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIRST_DAMPING, _LEAST_DAMPING = 1e-4, 1e-12


@dataclass
class LogisticFit:
    """Fitted coefficients and the objective reached."""

    features: list[str]
    intercept: float
    coefficients: np.ndarray
    objective: float
    iterations: int


def _linear(intercept: float, coef: Sequence[float], cols: Sequence[Column]) -> Column:
    eta = F.lit(float(intercept))
    for b, x in zip(coef, cols):
        if b != 0.0:
            eta = eta + F.lit(float(b)) * x
    return eta


def _solve_quadratic(H: np.ndarray, q: np.ndarray, l1: np.ndarray, start: np.ndarray) -> np.ndarray:
    """argmin ``t'Ht / 2 + q't + sum(l1 * |t|)`` for a positive definite H, by feature-sign search.

    With the signs fixed this is a linear solve. Where the solution would change
    a sign, the best point on the way there is taken; then the zero whose gradient
    exceeds its penalty most joins in, until there is none.
    """
    def value(t):
        return t @ H @ t / 2 + q @ t + l1 @ np.abs(t)

    t, signs = start.copy(), np.sign(start)
    for _ in range(20 * len(t)):
        active = (signs != 0) | (l1 == 0)
        new = np.zeros(len(t))
        new[active] = np.linalg.solve(H[np.ix_(active, active)], -(q + l1 * signs)[active])
        turned = (l1 > 0) & (new * t < 0)
        points = [new]
        for j in np.flatnonzero(turned):
            point = t + t[j] / (t[j] - new[j]) * (new - t)
            point[j] = 0.0
            points.append(point)
        best = min(points, key=value)
        if value(best) > value(t):
            return t
        t, signs = best, np.sign(best)
        if turned.any():
            continue
        excess = np.where((t == 0) & (l1 > 0), np.abs(H @ t + q) - l1 * (1 + 1e-9), 0.0)
        j = int(np.argmax(excess))
        if excess[j] <= 1e-12 * np.abs(q).max():
            return t
        signs[j] = -np.sign(H[j] @ t + q[j])
    return t


def _sums(rows: DataFrame, points: np.ndarray, weights: Sequence[int], mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Per point (one row each): loss, gradient and flattened Hessian of ``sum(w * logloss)``.

    ``weights`` gives the number of each point's weight column.
    """
    n, k = points.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + k + k * k, n))
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            x, y, w = columns[:k - 1], columns[k - 1], np.column_stack(columns[k:])[:, weights]
            A = np.column_stack([np.ones(len(y)), *((v - m) / s for v, m, s in zip(x, mean, scale))])
            eta = A @ points.T
            p = 0.5 * (1.0 + np.tanh(eta / 2))
            total[0] += (w * (np.logaddexp(0.0, eta) - y[:, None] * eta)).sum(0)
            total[1:k + 1] += A.T @ (w * (p - y[:, None]))
            total[k + 1:] += (A[:, :, None] * A[:, None, :]).reshape(len(y), -1).T @ (w * p * (1.0 - p))
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.T.ravel())], ["place", "value"])

    added = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(n * (1 + k + k * k))
    out[added["place"].to_numpy()] = added["value"].to_numpy()
    return out.reshape(n, -1)


class _Search:
    """The state of one setting's fit, in centred and scaled coordinates."""

    def __init__(self, c: float, l1_share: float, scale: np.ndarray, tol: float):
        self.c, self.tol = c, tol
        self.l1 = np.append(0.0, l1_share / scale)
        self.l2 = np.append(0.0, (1.0 - l1_share) / scale ** 2)
        self.at = self.next = np.zeros(len(scale) + 1)
        self.value, self.damping, self.done = np.inf, _FIRST_DAMPING, False

    def penalty(self, t: np.ndarray) -> float:
        return float(self.l1 @ np.abs(t) + self.l2 @ t ** 2 / 2)

    def take(self, sums: np.ndarray) -> None:
        """Accept or reject the proposed point by its sums, then propose the next one."""
        k = len(self.at)
        value = self.c * sums[0] + self.penalty(self.next)
        if value <= self.value:
            self.at, self.value = self.next, value
            self.gradient, self.hessian = self.c * sums[1:k + 1], self.c * sums[k + 1:].reshape(k, k)
            self.damping = max(self.damping / 10, _LEAST_DAMPING)
        else:
            self.damping *= 20
        self.propose()

    def propose(self) -> None:
        while True:
            size = np.maximum(np.diag(self.hessian), 1e-12 * max(1.0, np.diag(self.hessian).max()))
            H = self.hessian + np.diag(self.damping * size)
            self.next = _solve_quadratic(H + np.diag(self.l2), self.gradient - H @ self.at, self.l1, self.at)
            step = self.next - self.at
            gain = self.penalty(self.at) - self.penalty(self.next) - self.gradient @ step - step @ self.hessian @ step / 2
            if gain > self.tol * max(self.value, 1.0):
                return
            if self.damping <= _LEAST_DAMPING:
                self.done = True
                return
            self.damping = max(self.damping / 100, _LEAST_DAMPING)


def fit_penalised_logistic(df: DataFrame, features: Sequence[str], settings: Sequence[tuple[float, float]],
                           label: str = "label", weight: str | None | Sequence[str | None] = "weight", max_iter: int = 200,
                           tol: float = 1e-11) -> list[LogisticFit]:
    """One fit for each of the ``settings`` (C, l1_share) on the rows of ``df`` (plain numeric columns).

    ``weight`` names the weight column of all settings, or lists one for each; None weighs every row 1.
    Weights of 0 keep rows out of a fit, so that fits on different rows share their passes. ``tol`` is the relative gain below which a fit has reached its minimum.
    """
    if any(c <= 0 for c, _ in settings):
        raise ValueError("C must be positive")
    own = [weight] * len(settings) if weight is None or isinstance(weight, str) else list(weight)
    columns = list(dict.fromkeys(own))
    weights = [columns.index(w) for w in own]
    names = [f"x{i}" for i in range(len(features))]
    rows = df.select(*[F.col(f).cast("double").alias(x) for f, x in zip(features, names)],
                     F.col(label).cast("double").alias("y"),
                     *[(F.col(w).cast("double") if w else F.lit(1.0)).alias(f"w{i}") for i, w in enumerate(columns)],
                     ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = rows.agg(F.count("*"), *[f(x) for f in (F.avg, F.stddev_pop) for x in names]).first()
        mean, scale = np.array([v or 0.0 for v in moments[1:]]).reshape(2, -1)
        scale = np.where(scale > 0, scale, 1.0)
        searches = [_Search(float(c), share, scale, tol) for c, share in settings]
        passes = [0] * len(searches)
        for _ in range(max_iter):
            open_ = [i for i, search in enumerate(searches) if not search.done]
            if not open_:
                break
            points = np.array([searches[i].next for i in open_])
            for i, sums in zip(open_, _sums(rows, points, [weights[i] for i in open_], mean, scale)):
                searches[i].take(sums)
                passes[i] += 1
        if not all(search.done for search in searches):
            failed = [setting for setting, search in zip(settings, searches) if not search.done]
            raise RuntimeError(f"no minimum found in {max_iter} passes for (C, l1_share) {failed}")
    finally:
        rows.unpersist()
    fits = []
    for search, n in zip(searches, passes):
        b = search.at[1:] / scale
        fits.append(LogisticFit(list(features), float(search.at[0] - b @ mean), b, float(search.value), n))
    return fits


class _LogisticWriter(MLWriter):
    def __init__(self, model: PenalisedLogisticModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        fit = asdict(self.model.fit_result)
        fit["coefficients"] = [float(b) for b in fit["coefficients"]]
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"fit": fit})


class _LogisticReader(MLReader):
    def load(self, path: str) -> PenalisedLogisticModel:
        fit = DefaultParamsReader.loadMetadata(path, self.sparkSession)["fit"]
        return PenalisedLogisticModel(LogisticFit(**{**fit, "coefficients": np.array(fit["coefficients"])}))


class PenalisedLogisticModel(Model, MLWritable, MLReadable):
    """Scores plain feature columns: prediction 1 when the fitted probability exceeds 0.5."""

    def __init__(self, fit: LogisticFit, prediction_col: str = "prediction"):
        super().__init__()
        self.fit_result = fit
        self.prediction_col = prediction_col

    @property
    def intercept(self) -> float:
        return self.fit_result.intercept

    @property
    def coefficients(self) -> np.ndarray:
        return self.fit_result.coefficients

    def write(self) -> MLWriter:
        return _LogisticWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LogisticReader()

    def setPredictionCol(self, value: str) -> PenalisedLogisticModel:
        self.prediction_col = value
        return self

    def setFeaturesCol(self, value: str) -> PenalisedLogisticModel:
        """Features are read from their own columns; kept for a uniform scoring API."""
        return self

    def margin(self) -> Column:
        f = self.fit_result
        return _linear(f.intercept, f.coefficients, [F.col(c).cast("double") for c in f.features])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.prediction_col, F.when(self.margin() > 0, 1.0).otherwise(0.0))
