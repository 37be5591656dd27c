"""A small exact solver for weighted, penalised logistic regression (test reference).

Minimises ``C * sum(w * logloss) + l1_share * sum|b| + (1 - l1_share) / 2 * sum(b^2)``
with an unpenalised intercept, by proximal Newton steps. Each step's
quadratic subproblem is solved exactly for a pure L2 penalty and by
coordinate descent to convergence otherwise. Meant for the few thousand
rows of a test table, where it reaches machine precision.
"""

from __future__ import annotations

import numpy as np


def weighted_loss(X, y, w, intercept, coef):
    eta = intercept + X @ coef
    return np.sum(w * (np.logaddexp(0.0, eta) - y * eta))


def objective(X, y, w, c, l1_share, intercept, coef):
    return c * weighted_loss(X, y, w, intercept, coef) + l1_share * np.sum(np.abs(coef)) + 0.5 * (1 - l1_share) * np.sum(coef ** 2)


def _subproblem(g, H, theta, l1, l2):
    """argmin_t g.(t - theta) + 1/2 (t - theta)' H (t - theta) + sum l1|t_1:| + 1/2 sum l2 t_1:^2."""
    d = len(theta)
    reg = np.concatenate([[0.0], l2])
    if not np.any(l1):
        return theta - np.linalg.solve(H + np.diag(reg), g + reg * theta)
    new = theta.copy()
    for _sweep in range(20000):
        largest = 0.0
        for j in range(d):
            gj = g[j] + H[j] @ (new - theta)
            hj = H[j, j]
            if j == 0:
                step = -gj / hj
                new[0] += step
            else:
                z = hj * new[j] - gj
                value = np.sign(z) * max(abs(z) - l1[j - 1], 0.0) / (hj + l2[j - 1])
                step = value - new[j]
                new[j] = value
            largest = max(largest, abs(step))
        if largest < 1e-15 * (1 + np.max(np.abs(new))):
            break
    return new


def solve(X, y, w, c, l1_share, iters=100):
    X = np.asarray(X, float)
    y = np.asarray(y, float)
    w = np.asarray(w, float)
    scale = X.std(axis=0)
    scale[scale == 0] = 1.0
    Z = X / scale                       # work on scaled columns, map back at the end
    l1 = l1_share / scale               # penalties on scaled coefficients
    l2 = (1 - l1_share) / scale ** 2
    A = np.hstack([np.ones((len(y), 1)), Z])
    theta = np.zeros(A.shape[1])

    def f(t):
        smooth = c * weighted_loss(Z, y, w, t[0], t[1:])
        return smooth + np.sum(l1 * np.abs(t[1:])) + 0.5 * np.sum(l2 * t[1:] ** 2)

    current = f(theta)
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(A @ theta)))
        g = c * A.T @ (w * (p - y))
        H = c * (A * (w * p * (1 - p))[:, None]).T @ A
        direction = _subproblem(g, H, theta, l1, l2) - theta
        if np.max(np.abs(direction)) < 1e-13 * (1 + np.max(np.abs(theta))):
            break
        step = 1.0
        while step > 1e-12:
            cand = theta + step * direction
            value = f(cand)
            if value <= current:
                break
            step /= 2
        if value > current:
            break
        theta, current = cand, value
    return theta[0], theta[1:] / scale
