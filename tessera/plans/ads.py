"""Advertising budgets and units sold: least-squares fits, their errors, and gradient descent."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linear, metrics
from tessera.sources.tables import read_table

LABEL = "units_sold"
BUDGETS = ["tv", "radio", "newspaper"]


def markets(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    return read_table(spark, data_dir, "ad_markets").na.drop(subset=[*cols, LABEL])


def ad_simple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    m = markets(spark, data_dir, ["tv"])
    fit = m.agg(F.regr_intercept(LABEL, "tv").alias("b"), F.regr_slope(LABEL, "tv").alias("w")).first()
    pred = m.withColumn("__p", F.lit(fit["b"]) + F.lit(fit["w"]) * F.col("tv"))
    err = metrics.regression_metrics(pred, LABEL, "__p")
    return err.select(
        "n", F.lit(fit["b"]).alias("intercept"), F.lit(fit["w"]).alias("slope"), "r2", "mse", "rmse", "mae"
    )


def multiple_fit(spark: SparkSession, data_dir: str):
    m = markets(spark, data_dir, BUDGETS)
    return m, linear.ols(linear.gram(m, BUDGETS, LABEL)[None])


def ad_multiple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    _, (b, w) = multiple_fit(spark, data_dir)
    rows = [("intercept", float(b))] + [(f, float(v)) for f, v in zip(BUDGETS, w)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def ad_prediction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    m, (b, w) = multiple_fit(spark, data_dir)
    pred = F.lit(float(b))
    for f, v in zip(BUDGETS, w):
        pred = pred + F.lit(float(v)) * F.col(f)
    scored = m.withColumn("__p", pred)
    err = metrics.regression_metrics(scored, LABEL, "__p")
    fit = metrics.line_fit(scored, "__p", LABEL)
    return err.join(fit, F.lit(True)).select("mse", "rmse", "mae", "r2", "slope", "intercept", "r")


def ad_gradient_descent(
    spark: SparkSession, data_dir: str, steps: int = 100_000, rate: float = 0.001, b0: float = 0.001, w0: float = 0.001
) -> DataFrame:
    """Full-batch gradient descent of units sold on radio, every step's (b, w, mse).

    One pass gives the means of x, y, x^2, xy and y^2. A descent step is the
    linear map theta' = A theta + c with A = I - rate * M, M = [[1, mx], [mx, mxx]],
    so step t is theta* + V diag(lambda^t) V' (theta0 - theta*) by A's eigenvectors.
    Spark then generates every step's row independently, in parallel.
    """
    m = markets(spark, data_dir, ["radio"])
    s = m.agg(
        F.avg("radio").alias("mx"), F.avg(LABEL).alias("my"), F.avg(F.col("radio") ** 2).alias("mxx"),
        F.avg(F.col("radio") * F.col(LABEL)).alias("mxy"), F.avg(F.col(LABEL) ** 2).alias("myy"),
    ).first()
    mx, my, mxx, mxy, myy = (float(s[k]) for k in ("mx", "my", "mxx", "mxy", "myy"))
    big_m = np.array([[1.0, mx], [mx, mxx]])
    rhs = np.array([my, mxy])
    star = np.linalg.solve(big_m, rhs)
    lam, vec = np.linalg.eigh(np.eye(2) - rate * big_m)
    d0 = vec.T @ (np.array([b0, w0]) - star)
    t = F.col("id").cast("double")
    p1, p2 = F.pow(F.lit(float(lam[0])), t), F.pow(F.lit(float(lam[1])), t)
    b = F.lit(float(star[0])) + F.lit(float(vec[0, 0] * d0[0])) * p1 + F.lit(float(vec[0, 1] * d0[1])) * p2
    w = F.lit(float(star[1])) + F.lit(float(vec[1, 0] * d0[0])) * p1 + F.lit(float(vec[1, 1] * d0[1])) * p2
    steps_df = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("step"), b.alias("b"), w.alias("w"))
    mse = (
        F.col("b") ** 2 + F.col("w") ** 2 * mxx + myy + 2 * F.col("b") * F.col("w") * mx
        - 2 * F.col("b") * my - 2 * F.col("w") * mxy
    )
    return steps_df.withColumn("mse", mse)
