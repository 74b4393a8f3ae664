"""Ozone at the stations: exposure, forecasts held against measurements, and a day-ahead model.

All start from the observations: one finite value for each whole hour and station.
Their number is bounded by stations and hours, however often rows repeat, so a
station's whole series fits into one task.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.operators.forecasts import horizon_long
from aerolake.operators.params import ts
from aerolake.plans.load import known_measurements
from aerolake.session import run_folder
from aerolake.sources import tables as TB
from aerolake.sources.tables import bounded_broadcast

OZONE = "cont_otres"
#: Hours in a running mean, and how many of them must have an observation.
MEAN_HOURS, LEAST_HOURS = 8, 6


def finite(val: Column) -> Column:
    return val.isNotNull() & ~F.isnan(val) & (F.abs(val) < float("inf"))


def hourly_values(obs: DataFrame, variables: list[str]) -> DataFrame:
    """One finite value for each variable, station and whole hour: variable, id_est, fecha, val.

    Of several rows the one with the lowest id counts, null ids last, then the lowest val.
    """
    whole = (F.minute("fecha") == 0) & (F.second("fecha") == 0) & (F.date_format("fecha", "SSSSSS") == "000000")
    rows = obs.where(F.col("variable").isin(variables) & F.col("id_est").isNotNull() & finite(F.col("val")) & whole)
    same = rows.groupBy("variable", "id_est", "fecha", F.coalesce("id", F.lit(2**63 - 1)).alias("id")).agg(F.min("val").alias("val"))
    return same.groupBy("variable", "id_est", "fecha").agg(F.min_by("val", "id").alias("val"))


def observations(obs: DataFrame) -> DataFrame:
    """Ozone by whole hour and station: id_est, fecha, val."""
    return hourly_values(obs, [OZONE]).drop("variable")


def hour_number(fecha: Column) -> Column:
    return F.timestamp_diff("HOUR", ts(datetime(1970, 1, 1)), fecha)


def daily_max_8h(obs: DataFrame) -> DataFrame:
    """Highest 8-hour running mean of each station and day, and the day's number of running means.

    A mean ends at hour h and reaches back over midnight. It needs 6 of its 8 hours;
    h itself may lack an observation, at most two hours after the last one.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(MEAN_HOURS - LEAST_HOURS))).alias("later")
    ends = observations(obs).select("id_est", "fecha", F.col("val").cast("double").alias("val"), later)
    ends = ends.groupBy("id_est", F.timestamp_add("HOUR", F.col("later"), F.col("fecha")).alias("fecha")).agg(
        F.max(F.when(F.col("later") == 0, F.col("val"))).alias("val"))
    frame = Window.partitionBy("id_est").orderBy("hour").rangeBetween(1 - MEAN_HOURS, 0)
    means = ends.withColumn("hour", hour_number(F.col("fecha"))).select(
        "id_est", F.to_date("fecha").alias("day"), F.avg("val").over(frame).alias("mean"), F.count("val").over(frame).alias("n"))
    return means.where(F.col("n") >= LEAST_HOURS).groupBy("id_est", "day").agg(
        F.max("mean").alias("max_8h"), F.count(F.lit(1)).cast("int").alias("n_means"))


def verify_forecasts(forecasts: DataFrame, types: DataFrame, obs: DataFrame) -> DataFrame:
    """Errors of ozone forecasts per type and horizon, where the forecast hour was measured later."""
    values = horizon_long(forecasts).where(finite(F.col("val")) & F.col("id_est").isNotNull())
    values = values.select("id_est", F.col("target_fecha").alias("fecha"), "id_tipo_pronostico", "horizon", F.col("val").cast("double").alias("forecast"))
    pairs = values.join(observations(obs).withColumnRenamed("val", "observed"), ["id_est", "fecha"])
    error = F.col("forecast") - F.col("observed").cast("double")
    per = pairs.groupBy("id_tipo_pronostico", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg("forecast").alias("mean_forecast"), F.avg(F.col("observed").cast("double")).alias("mean_observed"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
    names = bounded_broadcast(types.select(F.col("id").cast("double").alias("type_id"), "tipo_pronostico"))
    named = per.join(names, F.col("id_tipo_pronostico").cast("double") == F.col("type_id"), "left")
    return named.select("id_tipo_pronostico", "tipo_pronostico", "horizon", "n", "mean_forecast", "mean_observed", "mae", "rmse")


# -- day-ahead model ------------------------------------------------------------

TRAIN_BEFORE = datetime(2024, 1, 1)
FORECAST_FROM = datetime(2024, 1, 2)
#: A forecast may use what was measured from a week to a day before its hour.
OLDEST, NEWEST = 7 * 24, 24
#: Observations that the mean of all stations weighs in a station's own mean.
PRIOR = 50.0
RIDGE = 1.0


def with_past(rows: DataFrame) -> DataFrame:
    """Observations with the mean of their station's values a day to a week earlier (null: none)."""
    past = Window.partitionBy("id_est").orderBy("hour").rangeBetween(-OLDEST, -NEWEST)
    return rows.withColumn("hour", hour_number(F.col("fecha"))).withColumn("past", F.avg(F.col("val").cast("double")).over(past)).drop("hour")


def design(rows: pd.DataFrame, mean: float) -> np.ndarray:
    """Inputs of the regression: daily and yearly waves, their products, the station's mean and its last days."""
    day = 2 * np.pi * rows["fecha"].dt.hour.to_numpy() / 24
    year = 2 * np.pi * rows["fecha"].dt.dayofyear.to_numpy() / 365.25
    daily = [f(k * day) for k in (1, 2, 3) for f in (np.sin, np.cos)]
    yearly = [f(k * year) for k in (1, 2) for f in (np.sin, np.cos)]
    station = (rows["station_mean"].fillna(mean) - mean).to_numpy(float)
    past = (rows["past"].fillna(mean) - mean).to_numpy(float)
    return np.column_stack([np.ones(len(rows)), *daily, *yearly, *[a * b for a in daily[:2] for b in yearly[:2]], station, past])


def train(observed: DataFrame, path: str) -> None:
    """Fit the regression to observations before 2024 and write it to `path`: the weights, and the stations' means.

    Each task adds up the products of its rows; only their sums, a few hundred numbers, come to the driver.
    """
    rows = with_past(observed.where(F.col("fecha") < ts(TRAIN_BEFORE)))
    total = rows.agg(F.avg("val")).first()[0] or 0.0
    sums = rows.groupBy("id_est").agg(F.sum(F.col("val").cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
    sums.select("id_est", ((F.col("s") + PRIOR * total) / (F.col("n") + PRIOR)).alias("station_mean")).write.parquet(f"{path}/stations")
    rows = rows.join(bounded_broadcast(rows.sparkSession.read.parquet(f"{path}/stations")), "id_est", "left")

    def products(batches):
        for batch in batches:
            x = design(batch, total)
            xy = np.column_stack([x, batch["val"].to_numpy(float) - total])
            yield pd.DataFrame({"place": np.arange(xy.shape[1] * x.shape[1]), "value": (x.T @ xy).ravel()})

    added = rows.select("fecha", "val", "past", "station_mean").mapInPandas(products, "place int, value double").groupBy("place").agg(F.sum("value"))
    found = dict(added.collect())
    size = int(len(found) ** 0.5)  # size * (size + 1) products
    weights = np.zeros(0)
    if found:
        xy = np.array([found[k] for k in range(len(found))]).reshape(size, size + 1)
        weights = np.linalg.solve(xy[:, :size] + RIDGE * np.eye(size), xy[:, size])
    rows.sparkSession.createDataFrame([(float(total), weights.tolist())], "mean double, weights array<double>").coalesce(1).write.parquet(f"{path}/weights")


def forecast(observed: DataFrame, path: str) -> DataFrame:
    """Forecast each observation from 2024-01-02 on with a written model: fecha, id_est, observed, predicted.

    Uses nothing measured later than 24 hours before the hour that it forecasts.
    """
    spark = observed.sparkSession
    mean, weights = spark.read.parquet(f"{path}/weights").select("mean", "weights").first()
    known = bounded_broadcast(spark.read.parquet(f"{path}/stations"))
    week = ts(datetime(2023, 12, 26))
    rows = with_past(observed.where(F.col("fecha") >= week)).where(F.col("fecha") >= ts(FORECAST_FROM)).join(known, "id_est", "left")

    def predict(batches):
        for batch in batches:
            x = design(batch, mean)
            yield pd.DataFrame({"fecha": batch["fecha"], "id_est": batch["id_est"], "observed": batch["val"],
                                "predicted": mean + (x @ np.array(weights) if weights else np.zeros(len(x)))})

    return rows.select("fecha", "id_est", "val", "past", "station_mean").mapInPandas(predict, "fecha timestamp_ntz, id_est string, observed float, predicted double")


# -- jobs over a folder of tables -------------------------------------------------

def daily_max_8h_from(spark: SparkSession, folder: str) -> DataFrame:
    return daily_max_8h(TB.measurements(spark, folder))


def forecast_verification_from(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts against the store and what the saved pages would add to it."""
    return verify_forecasts(TB.forecasts(spark, folder), TB.forecast_types(spark, folder), known_measurements(spark, folder, [OZONE]))


def day_ahead_model_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Train on the store, write the model below `root`, and forecast with it."""
    root = root or run_folder(spark, "ozone_day_ahead_model")
    observed = observations(TB.measurements(spark, folder))
    train(observed, f"{root}/model")
    return forecast(observed, f"{root}/model")


DAILY_MAX_8H_SQL = """
WITH o AS (
  SELECT id_est, fecha, CAST(val AS DOUBLE) AS val FROM measurements
  WHERE variable = 'cont_otres' AND id_est IS NOT NULL AND isfinite(val) AND date_trunc('hour', fecha) = fecha
  QUALIFY row_number() OVER (PARTITION BY id_est, fecha ORDER BY id NULLS LAST, val) = 1),
h AS (SELECT DISTINCT id_est, fecha + k * INTERVAL 1 HOUR AS fecha FROM o, range(0, 8) r(k)),
m AS (SELECT h.id_est, h.fecha, avg(o.val) AS mean FROM h JOIN o ON o.id_est = h.id_est
      AND o.fecha BETWEEN h.fecha - INTERVAL 7 HOUR AND h.fecha GROUP BY ALL HAVING count(*) >= 6)
SELECT id_est, CAST(fecha AS DATE) AS day, max(mean) AS max_8h, CAST(count(*) AS INTEGER) AS n_means FROM m GROUP BY ALL
"""
