"""Ridge regression from sums of products, so that any number of penalties and folds costs one pass.

A linear fit and its error depend on the rows only through counts, means and covariances. These are
gathered once per part of the data; parts add up, and every fit is then the solution of a system with one
equation per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Row count, means and population covariances of the features and, last, the label."""

    n: int
    mean: np.ndarray
    cov: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        gap = other.mean - self.mean
        cov = (self.n * self.cov + other.n * other.cov) / n + np.outer(gap, gap) * (self.n * other.n / n**2)
        return Moments(n, self.mean + gap * (other.n / n), cov)


def moments(df: DataFrame, features: Sequence[str], label: str, part: str) -> dict[object, Moments]:
    """The moments of each value of ``part``, which must be few. Rows must have no nulls."""
    names = [*features, label]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    rows = df.groupBy(part).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs],
    )
    out = {}
    for row in rows.collect():
        cov = np.zeros((len(names), len(names)))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
        out[row[part]] = Moments(row.n, np.array([row[f"m{i}"] for i in range(len(names))]), cov)
    return out


def fit(data: Moments, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and weights, as Spark's linear regression finds them on standardised features and label.

    A feature without spread gets no weight, and a label without spread leaves only the intercept.
    """
    k = len(data.mean) - 1
    spread = np.sqrt(np.diag(data.cov))
    used = np.flatnonzero(spread[:k] > 0)
    weights = np.zeros(k)
    if len(used) and spread[k] > 0:
        scale = spread[used]
        system = data.cov[np.ix_(used, used)] / np.outer(scale, scale) + penalty / spread[k] * np.eye(len(used))
        weights[used] = np.linalg.lstsq(system, data.cov[used, k] / scale, rcond=None)[0] / scale
    return float(data.mean[k] - data.mean[:k] @ weights), weights


def rmse(data: Moments, intercept: float, weights: np.ndarray) -> float:
    """Root mean squared error of a fit on the rows that ``data`` was gathered from."""
    turn = np.append(-weights, 1.0)
    return float(np.sqrt(max(turn @ data.cov @ turn, 0.0) + (turn @ data.mean - intercept) ** 2))


def tune(folds: Sequence[Moments], penalties: Sequence[float]) -> list[float]:
    """For each penalty the mean error over all folds, each scored by the fit on the others."""
    rest = [reduce(Moments.__add__, [f for f in folds if f is not fold]) for fold in folds]
    return [
        float(np.mean([rmse(fold, *fit(others, penalty)) for fold, others in zip(folds, rest, strict=True)]))
        for penalty in penalties
    ]
