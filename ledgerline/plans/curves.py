"""Curve fitting on noisy samples of a smooth curve: a straight line, polynomials of degree
0 to 9, a degree-12 lasso, predictions on an even grid, a train/test degree sweep, and the
underfit / overfit / best degree it implies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.metrics.binary import r2_score
from ledgerline.models.regression import fit_lasso, fit_polynomial
from ledgerline.operators.sampling import exact_holdout, split_frames
from ledgerline.selection.crossval import diagnose_fit
from ledgerline.sources.tables import read_table

TABLE = "curve_points"
KEY = "point_id"


def points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE).select(KEY, "x", "y")


def _quality(pred: DataFrame) -> DataFrame:
    err = F.col("y") - F.col("prediction")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                    (F.var_pop("y") * F.count(F.lit(1))).alias("sst"))


def curve_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x through all points, with n and R2."""
    df = points(spark, base).cache()
    fit = fit_polynomial(df, 1)
    slope = float(fit.model.coefficients[0]) / ((fit.hi - fit.lo) / 2.0)
    intercept = float(fit.model.intercept) - slope * (fit.hi + fit.lo) / 2.0
    q = _quality(fit.predict(df))
    return q.select("n", F.lit(intercept).alias("intercept"), F.lit(slope).alias("slope"),
                    (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"))


CURVE_LINEAR_FIT_SQL = """
WITH f AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b, avg(y) AS my, count(*) AS n
           FROM curve_points)
SELECT max(f.n) AS n, max(f.a) AS intercept, max(f.b) AS slope,
  1 - sum((y - (f.a + f.b * x)) * (y - (f.a + f.b * x))) / sum((y - f.my) * (y - f.my)) AS r2
FROM curve_points, f
"""


def curve_polynomial_fit(spark: SparkSession, base: str, degrees=range(10)) -> DataFrame:
    """R2 and RMSE of least-squares polynomials of each degree through all points."""
    df = points(spark, base).cache()
    rows = []
    for d in degrees:
        q = _quality(fit_polynomial(df, d).predict(df)).first()
        # The mean leaves exactly the total sum of squares: R2 is 0 by definition at degree 0.
        r2 = 0.0 if d == 0 else 1.0 - q["sse"] / q["sst"]
        rows.append((d, r2, (q["sse"] / q["n"]) ** 0.5))
    return spark.createDataFrame(rows, "degree int, r2 double, rmse double")


def curve_lasso_fit(spark: SparkSession, base: str, alpha: float = 0.01, degree: int = 12) -> DataFrame:
    """Lasso on raw powers x^1..x^12 (alpha 0.01): R2 and the minimised objective."""
    df = points(spark, base).cache()
    fit = fit_lasso(df, degree, alpha)
    q = _quality(fit.predict(df))
    penalty = alpha * sum(abs(w) for w in fit.weights)
    return q.select((F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
                    (F.col("sse") / (2.0 * F.col("n")) + F.lit(penalty)).alias("objective"))


def curve_prediction_grid(spark: SparkSession, base: str, degrees=(1, 3, 6, 9), points_: int = 100) -> DataFrame:
    """Fitted values of degree 1, 3, 6 and 9 polynomials on x_i = 10 i / 99, i = 0..99."""
    df = points(spark, base).cache()
    grid = spark.range(points_).select(F.col("id").cast("int").alias("i"),
                                       (F.lit(10.0) * F.col("id") / F.lit(points_ - 1)).alias("x"))
    parts = []
    for d in degrees:
        fit = fit_polynomial(df, d)
        parts.append(fit.predict(grid).select(F.lit(d).cast("int").alias("degree"), "i", "x",
                                              F.col("prediction").alias("y_hat")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curve_degree_sweep(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Train and test R2 of least squares for degrees 0..9 and 12, and of the degree-12 lasso,
    on an exact 75/25 split by point id."""
    train, test = split_frames(exact_holdout(points(spark, base), KEY, 0.25, seed))
    train, test = train.cache(), test.cache()
    bounds_row = train.agg(F.min("x"), F.max("x")).first()
    bounds = (float(bounds_row[0]), float(bounds_row[1]))
    rows = []

    def r2(pred: DataFrame) -> float:
        return r2_score(pred, "y", "prediction").first()["r2"]

    for d in list(range(10)) + [12]:
        fit = fit_polynomial(train, d, bounds=bounds)
        # A degree-0 fit is the training mean, whose training R2 is 0 by definition.
        r2_train = 0.0 if d == 0 else r2(fit.predict(train))
        rows.append(("ls", d, r2_train, r2(fit.predict(test))))
    lasso = fit_lasso(train, 12, 0.01)
    rows.append(("lasso", 12, r2(lasso.predict(train)), r2(lasso.predict(test))))
    return spark.createDataFrame(rows, "model string, degree int, r2_train double, r2_test double")


def degree_fit_diagnosis(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Underfit (lowest train R2), overfit (widest train-test gap), good (best test R2) degree
    among least squares of degree 0..9; ties to the lowest degree."""
    sweep = curve_degree_sweep(spark, base, seed).where((F.col("model") == "ls") & (F.col("degree") <= 9))
    return diagnose_fit(sweep, "degree", "r2_train", "r2_test").select(
        F.col("underfit").cast("int"), F.col("overfit").cast("int"), F.col("good").cast("int"))
