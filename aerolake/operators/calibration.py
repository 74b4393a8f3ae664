"""Correction of ozone forecasts by what was measured after earlier ones.

A linear regression learns the error of a forecast from its value, its horizon and the
hour of the day that it is for. Its sums are ordinary aggregates; only those, a few dozen
numbers, reach the driver. The learned weights are written as a table, from which
later forecasts are corrected without learning again.
"""

from __future__ import annotations

from math import pi

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.forecasts import horizon_long
from aerolake.operators.ozone import OZONE, TRAIN_BEFORE, finite, observations
from aerolake.operators.params import ts
from aerolake.plans.load import known_measurements
from aerolake.session import run_folder
from aerolake.sources import tables as TB

#: Pulls the correction towards none where there are few pairs to learn from.
RIDGE = 1.0


def inputs() -> list[Column]:
    """What the error may depend on, each of them about 1 in size."""
    val, horizon = F.col("val").cast("double") / 100, F.col("horizon") / 24
    angle = F.hour("target_fecha") * (2 * pi / 24)
    return [F.lit(1.0), val, horizon, val * horizon, F.sin(angle), F.cos(angle), val * F.sin(angle), val * F.cos(angle)]


def forecast_values(forecasts: DataFrame) -> DataFrame:
    return horizon_long(forecasts).where(finite(F.col("val")))


def learn_correction(values: DataFrame, observed: DataFrame, path: str) -> None:
    """Fit the errors of forecast values whose hour lies before 2024, and write the weights to `path`.

    `observed` has one value for each id_est and fecha. Without a single pair all weights are zero.
    """
    past = observed.where(F.col("fecha") < ts(TRAIN_BEFORE)).select("id_est", F.col("fecha").alias("target_fecha"), F.col("val").cast("double").alias("observed"))
    pairs = values.where(F.col("target_fecha") < ts(TRAIN_BEFORE)).join(past, ["id_est", "target_fecha"])
    x = inputs()
    row = pairs.select(F.array(*x, F.col("observed") - F.col("val").cast("double")).alias("x"))
    places = [(i, j) for i in range(len(x)) for j in range(i, len(x) + 1)]
    sums = row.agg(*[F.coalesce(F.sum(F.get("x", F.lit(i)) * F.get("x", F.lit(j))), F.lit(0.0)) for i, j in places]).first()
    products = np.zeros((len(x), len(x) + 1))
    for (i, j), s in zip(places, sums):
        products[i, j] = s
        if j < len(x):
            products[j, i] = s
    weights = np.linalg.solve(products[:, :-1] + RIDGE * np.eye(len(x)), products[:, -1])
    # Rounded, as sums differ in their last digits with the order in which tasks end.
    frame = values.sparkSession.createDataFrame([([round(float(w), 9) for w in weights],)], "weights array<double>")
    frame.coalesce(1).write.parquet(path)


def correct_forecasts(values: DataFrame, path: str) -> DataFrame:
    """Forecast values with `corrected`, by the weights written to `path`."""
    weights = values.sparkSession.read.parquet(path).first().weights
    error = sum((x * w for x, w in zip(inputs(), weights)), F.lit(0.0))
    return values.withColumn("corrected", F.col("val").cast("double") + error)


def forecast_calibration_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Learn from the pairs before 2024, write the correction below `root`, and correct the forecasts issued since."""
    path = f"{root or run_folder(spark, 'forecast_calibration')}/correction"
    values = forecast_values(TB.forecasts(spark, folder))
    learn_correction(values, observations(known_measurements(spark, folder, [OZONE])), path)
    later = correct_forecasts(values.where(F.col("fecha") >= ts(TRAIN_BEFORE)), path)
    return later.select("id", "horizon", "fecha", "id_est", "target_fecha", "val", "corrected")
