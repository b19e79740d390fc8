"""Polynomial least squares on ``pyspark.ml.regression.LinearRegression``, and an exact lasso.

Least-squares polynomials are fitted in the Chebyshev basis of x rescaled to [-1, 1]: it
spans the same functions as raw powers (so fitted values are the same least-squares fit) but
keeps the normal equations well conditioned up to high degree.  The lasso works on raw
powers, since rescaling would change what its penalty means.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chebyshev_columns(x: Column, degree: int, lo: float, hi: float) -> list[Column]:
    """T_1..T_degree of x mapped from [lo, hi] to [-1, 1], by the three-term recurrence."""
    mid, half = (hi + lo) / 2.0, (hi - lo) / 2.0 if hi > lo else 1.0
    u = (x - F.lit(mid)) / F.lit(half)
    cols, prev, cur = [], F.lit(1.0), u
    for d in range(1, degree + 1):
        if d == 1:
            cur = u
        else:
            prev, cur = cur, F.lit(2.0) * u * cur - prev
        cols.append(cur)
    return cols


def power_columns(x: Column, degree: int) -> list[Column]:
    """x^1 .. x^degree as plain products."""
    out, cur = [], None
    for _ in range(degree):
        cur = x if cur is None else cur * x
        out.append(cur)
    return out


@dataclass
class PolynomialFit:
    """A fitted polynomial; ``predict`` adds ``prediction`` to rows carrying x."""
    degree: int
    lo: float
    hi: float
    mean: float | None = None
    model: LinearRegressionModel | None = None
    x: str = "x"

    def features(self, df: DataFrame) -> DataFrame:
        cols = chebyshev_columns(F.col(self.x), self.degree, self.lo, self.hi)
        staged = df.withColumns({f"__c{i}": c for i, c in enumerate(cols)})
        return VectorAssembler(inputCols=[f"__c{i}" for i in range(len(cols))],
                               outputCol="__poly").transform(staged)

    def predict(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn("prediction", F.lit(self.mean))
        out = self.model.transform(self.features(df))
        return out.drop("__poly", *[f"__c{i}" for i in range(self.degree)])


def fit_polynomial(df: DataFrame, degree: int, x: str = "x", y: str = "y",
                   bounds: tuple[float, float] | None = None) -> PolynomialFit:
    """Least-squares polynomial of degree at most ``degree`` (degree 0 is the mean of y)."""
    if bounds is None:
        row = df.agg(F.min(x), F.max(x)).first()
        bounds = (float(row[0]), float(row[1]))
    lo, hi = bounds
    if degree == 0:
        return PolynomialFit(0, lo, hi, mean=df.agg(F.avg(y)).first()[0], x=x)
    fit = PolynomialFit(degree, lo, hi, x=x)
    lr = LinearRegression(featuresCol="__poly", labelCol=y, solver="normal", regParam=0.0,
                          standardization=False, fitIntercept=True)
    fit.model = lr.fit(fit.features(df))
    return fit


@dataclass
class LassoFit:
    degree: int
    intercept: float
    weights: list[float]
    x: str = "x"

    def predict(self, df: DataFrame) -> DataFrame:
        pred = F.lit(self.intercept)
        for w, p in zip(self.weights, power_columns(F.col(self.x), self.degree)):
            pred = pred + F.lit(w) * p
        return df.withColumn("prediction", pred)


def _power_products(df: DataFrame, degree: int, x: str, y: str) -> tuple[list[list[Fraction]], list[Fraction]]:
    """Mean products of the centred powers x^1..x^degree with each other and with the centred y.

    Spark sums Chebyshev polynomials of x, which keep their precision where high powers lose it: a
    product of two is half the sum of two others, so 3 * degree + 2 sums hold everything.  From
    there on the arithmetic is exact.
    """
    lo, hi = (float(v) for v in df.agg(F.min(x), F.max(x)).first())
    mid, half = (hi + lo) / 2, (hi - lo) / 2 or 1.0
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col(x) - mid) / half)))
    row = df.select(angle.alias("a"), F.col(y).alias("y")).agg(
        *(F.avg(F.cos(k * F.col("a"))) for k in range(2 * degree + 1)),
        *(F.avg(F.col("y") * F.cos(k * F.col("a"))) for k in range(degree + 1)), F.avg("y")).first()
    sums = [Fraction(v) for v in row]
    means, with_y, mean_y = sums[:2 * degree + 1], sums[2 * degree + 1:-1], sums[-1]

    powers = [[Fraction(1)]]                      # x^j as a sum of Chebyshev polynomials
    for _ in range(degree):
        grown = [Fraction(0)] * (len(powers[-1]) + 1)
        for k, c in enumerate(powers[-1]):
            grown[k] += c * Fraction(mid)
            grown[k + 1] += c * Fraction(half) / 2
            grown[abs(k - 1)] += c * Fraction(half) / 2
        powers.append(grown)
    average = [sum(c * means[k] for k, c in enumerate(p)) for p in powers[1:]]
    gram = [[sum(c * d * (means[i + j] + means[abs(i - j)]) / 2 for i, c in enumerate(p) for j, d in enumerate(q))
             - a * b for q, b in zip(powers[1:], average)] for p, a in zip(powers[1:], average)]
    return gram, [sum(c * with_y[k] for k, c in enumerate(p)) - a * mean_y for p, a in zip(powers[1:], average)] \
        + [mean_y, *average]


def _solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """Gaussian elimination of a positive definite system."""
    rows = [[*r, b] for r, b in zip(matrix, right)]
    for i, pivot in enumerate(rows):
        for r in rows[i + 1:]:
            share = r[i] / pivot[i]
            r[i:] = [u - share * v for u, v in zip(r[i:], pivot[i:])]
    out: list[Fraction] = []
    for i in reversed(range(len(rows))):
        known = sum(u * v for u, v in zip(rows[i][i + 1:-1], out))
        out.insert(0, (rows[i][-1] - known) / rows[i][i])
    return out


def fit_lasso(df: DataFrame, degree: int = 12, alpha: float = 0.01, x: str = "x", y: str = "y") -> LassoFit:
    """Lasso on raw powers x^1..x^degree: minimise SSE / (2n) + alpha * sum|w|, intercept free.

    The powers are nearly collinear, so the small problem that is left after one aggregate is
    solved by active sets in exact fractions, until the optimality conditions hold.
    """
    gram, rest = _power_products(df, degree, x, y)
    target, mean_y, average = rest[:degree], rest[degree], rest[degree + 1:]
    limit, weights, signs = Fraction(alpha), [Fraction(0)] * degree, {}
    while True:
        slope = [t - sum(g * w for g, w in zip(row, weights)) for row, t in zip(gram, target)]
        free = [j for j in range(degree) if j not in signs and abs(slope[j]) > limit and gram[j][j] > 0]
        if not free:
            break
        best = max(free, key=lambda j: (abs(slope[j]) - limit) ** 2 / gram[j][j])
        signs[best] = 1 if slope[best] > 0 else -1
        while signs:
            used = sorted(signs)
            aim = _solve([[gram[i][j] for j in used] for i in used], [target[i] - limit * signs[i] for i in used])
            crossed = [(weights[j] / (weights[j] - z), j) for j, z in zip(used, aim) if z * signs[j] <= 0]
            step = min(crossed)[0] if crossed else Fraction(1)
            for j, z in zip(used, aim):
                weights[j] += step * (z - weights[j])
            if not crossed:
                break
            for j in [j for share, j in crossed if share == step]:
                weights[j] = Fraction(0)
                del signs[j]
    intercept = mean_y - sum(w * a for w, a in zip(weights, average))
    return LassoFit(degree, float(intercept), [float(w) for w in weights], x=x)
