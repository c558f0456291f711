"""A one-feature logistic curve that turns a classifier's evidence into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS_PER_UNIT = 100
LARGEST = 50.0  # evidence beyond this counts as this, which bounds the number of bins
RIDGE = 1e-2


def fit_logistic(scored: DataFrame, evidence: str = "evidence", label: str = "label") -> tuple[float, float]:
    """Slope and intercept of P(label = 1) over rows (evidence, label 0 or 1).

    The rows are counted by evidence rounded to a hundredth, so the driver gets at most
    20,002 counts whatever the input.  Without rows of both labels the slope is 0 and the
    probability is the share of label 1, or 0 if there are no rows at all.
    """
    clipped = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col(evidence)))
    counts = (
        scored.groupBy(F.round(clipped * BINS_PER_UNIT).cast("int").alias("bin"), F.col(label).alias("label"))
        .count()
        .toPandas()
    )
    x = counts["bin"].to_numpy(dtype=float) / BINS_PER_UNIT
    y = counts["label"].to_numpy(dtype=float)
    weight = counts["count"].to_numpy(dtype=float)
    positive, total = float((weight * y).sum()), float(weight.sum())
    if positive in (0.0, total):
        return 0.0, LARGEST if positive else -LARGEST
    mean, spread = np.average(x, weights=weight), max(np.sqrt(np.cov(x, aweights=weight)), 1e-9)
    design = np.column_stack([(x - mean) / spread, np.ones_like(x)])
    beta = np.array([0.0, np.log(positive / (total - positive))])

    def loss(b: np.ndarray) -> float:
        z = design @ b
        return float((weight * (np.logaddexp(0, z) - y * z)).sum() + RIDGE * b[0] ** 2 / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -LARGEST, LARGEST)))
        gradient = design.T @ (weight * (p - y)) + [RIDGE * beta[0], 0]
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([RIDGE, 1e-9])
        step = np.linalg.solve(curvature, gradient)
        size = 1.0
        while size > 1e-6 and loss(beta - size * step) > loss(beta):
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return float(beta[0] / spread), float(beta[1] - beta[0] * mean / spread)


def probability(evidence: Column, slope: float, intercept: float) -> Column:
    return 1 / (1 + F.exp(-(evidence * slope + intercept)))
