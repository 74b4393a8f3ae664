"""Corrected forecasts, on forecasts and measurements that the tests make up."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from aerolake.operators import calibration

VALUES = "id long, fecha timestamp_ntz, id_est string, horizon int, target_fecha timestamp_ntz, val float"


@pytest.fixture(scope="module")
def made():
    """Forecasts that are too low by day and for near hours, some of them for hours without a measurement."""
    rng = random.Random(5)
    values, observed = [], {}
    for k in range(600):
        issued = datetime(2023, 10, 1) + timedelta(hours=7 * k)
        for horizon in (1, 9, 24):
            at = issued + timedelta(hours=horizon)
            val = float(rng.randint(10, 120))
            values.append((k, issued, rng.choice(["A", "B"]), horizon, at, val))
            if rng.random() < 0.8:
                true = val * (1.25 - horizon / 100) + 4 * math.sin(at.hour / 24 * 2 * math.pi) + rng.gauss(0, 2)
                observed[values[-1][2], at] = float(np.float32(true))
    return values, observed


def learned(spark, made, path, observed=None):
    values, everything = made
    rows = [(s, t, v) for (s, t), v in (everything if observed is None else observed).items()]
    frame = spark.createDataFrame(values, VALUES)
    calibration.learn_correction(frame, spark.createDataFrame(rows, "id_est string, fecha timestamp_ntz, val float"), path)
    return {(r.id, r.horizon): r.corrected for r in calibration.correct_forecasts(frame, path).collect()}


def test_correction_is_the_ridge_regression_and_helps_later(spark, made, tmp_path):
    values, observed = made
    corrected = learned(spark, made, f"{tmp_path}/a")

    def row(horizon, at, val):
        a = at.hour / 24 * 2 * math.pi
        v, h = val / 100, horizon / 24
        return [1, v, h, v * h, math.sin(a), math.cos(a), v * math.sin(a), v * math.cos(a)]

    past = [(row(h, at, v), observed[s, at] - v) for _, _, s, h, at, v in values if (s, at) in observed and at.year < 2024]
    x, y = np.array([r for r, _ in past]), np.array([e for _, e in past])
    weights = np.linalg.solve(x.T @ x + calibration.RIDGE * np.eye(8), x.T @ y)
    assert corrected == {(i, h): pytest.approx(v + np.dot(row(h, at, v), weights), abs=1e-5) for i, _, _, h, at, v in values}

    later = [(corrected[i, h], v, observed[s, at]) for i, issued, s, h, at, v in values if issued.year >= 2024 and (s, at) in observed]
    rmse = lambda k: math.sqrt(sum((r[k] - r[2]) ** 2 for r in later) / len(later))
    assert len(later) > 200 and rmse(0) < 0.5 * rmse(1)

    # What is measured from 2024 on changes nothing.
    changed = {k: v if k[1].year < 2024 else 999.0 for k, v in observed.items()}
    assert learned(spark, made, f"{tmp_path}/b", changed) == corrected


def test_without_pairs_forecasts_stay(spark, made, tmp_path):
    corrected = learned(spark, made, f"{tmp_path}/none", {("Z", datetime(2020, 1, 1)): 1.0})
    assert corrected == {(i, h): v for i, _, _, h, _, v in made[0]}
