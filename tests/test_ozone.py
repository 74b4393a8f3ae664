"""Ozone analyses against plain Python on rows that the tests make up."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.operators import ozone

START = datetime(2023, 12, 20)
OBS = "id long, fecha timestamp_ntz, val float, id_est string, variable string"


@pytest.fixture(scope="module")
def series():
    """Weeks of two stations with holes, and rows that do not count."""
    rng = np.random.default_rng(1)
    rows = []
    for k, station in enumerate(("AA1", "BB2")):
        for h in range(-400, 500):
            t = START + timedelta(hours=h)
            if rng.random() < 0.75:
                rows.append((h + 1000, t, float(np.float32(40 + 10 * k + 25 * math.sin(t.hour / 24 * 2 * math.pi) + rng.normal())), station, "cont_otres"))
    at = rows[5][1]
    return rows + [(1, at, 99.0, "AA1", "cont_otres"), (None, at, 0.0, "AA1", "cont_otres"), (2, START + timedelta(minutes=5), 500.0, "AA1", "cont_otres"),
                   (3, START, float("nan"), "CC3", "cont_otres"), (4, START, None, "CC3", "cont_otres"), (5, START, 9.0, None, "cont_otres"), (6, START, 9.0, "AA1", "cont_co")]


def kept(rows):
    best = {}
    for i, t, v, s, variable in rows:
        if variable == "cont_otres" and s and v is not None and math.isfinite(v) and t.minute == 0:
            best[s, t] = min(best.get((s, t), (math.inf, 0)), (math.inf if i is None else i, v))
    return {k: v for k, (_, v) in best.items()}


def test_daily_maximum_reaches_back_over_midnight(spark, series):
    values, expected = kept(series), {}
    for s in ("AA1", "BB2"):
        for h in range(-400, 510):
            t = START + timedelta(hours=h)
            window = [values[s, t - timedelta(hours=k)] for k in range(8) if (s, t - timedelta(hours=k)) in values]
            if len(window) >= 6:
                top, n = expected.get((s, t.date()), (0, 0))
                expected[s, t.date()] = max(top, sum(window) / len(window)), n + 1
    got = {(r.id_est, r.day): (r.max_8h, r.n_means) for r in ozone.daily_max_8h(spark.createDataFrame(series, OBS)).collect()}
    assert got.keys() == expected.keys() and all(got[k] == (pytest.approx(expected[k][0]), expected[k][1]) for k in got)


def test_forecasts_meet_what_was_measured_later(spark, series):
    values = kept(series)
    hours = ", ".join(f"hour_p{h:02d} float" for h in range(1, 25))
    # Forecasts made up for this test: the issue hour's number, its horizon, and some values that do not count.
    made = [(i, START + timedelta(hours=7 * i), None, s, "forecast_otres", kind, *[float("nan") if h == 3 else None if h == 4 else float(i + h) for h in range(1, 25)])
            for i, (s, kind) in enumerate([("AA1", 1), ("BB2", 1), ("AA1", None), (None, 1), ("zz", 2), ("AA1", 7)])]
    forecasts = spark.createDataFrame(made, f"id long, fecha timestamp_ntz, val float, id_est string, variable string, id_tipo_pronostico int, {hours}")
    types = spark.createDataFrame([(1.0, "one"), (2.5, "half")], "id float, tipo_pronostico string")
    pairs = {}
    for i, t, _, s, _, kind, *horizons in made:
        for h, v in enumerate(horizons, 1):
            there = values.get((s, t + timedelta(hours=h)))
            if v is not None and math.isfinite(v) and there is not None:
                pairs.setdefault((kind, h), []).append((v, there))
    got = {(r.id_tipo_pronostico, r.horizon): r for r in ozone.verify_forecasts(forecasts, types, spark.createDataFrame(series, OBS)).collect()}
    assert got.keys() == pairs.keys()
    for k, found in pairs.items():
        f, o = np.array(found).T
        exact = (len(f), f.mean(), o.mean(), abs(f - o).mean(), math.sqrt(((f - o) ** 2).mean()))
        assert tuple(got[k])[3:] == pytest.approx(exact) and got[k].tipo_pronostico == ("one" if k[0] == 1 else None)


def test_the_model_is_better_than_the_mean_and_sees_no_later_data(spark, series, tmp_path):
    observed = ozone.observations(spark.createDataFrame(series, OBS))
    ozone.train(observed, str(tmp_path / "model"))
    first = ozone.forecast(observed, str(tmp_path / "model")).toPandas().sort_values(["id_est", "fecha"])
    values = kept(series)
    assert len(first) == sum(t >= datetime(2024, 1, 2) for _, t in values)
    mean = np.mean([v for (_, t), v in values.items() if t < datetime(2024, 1, 1)])
    error = lambda guess: np.sqrt(((first["observed"] - guess) ** 2).mean())
    assert error(first["predicted"]) < 0.3 * error(mean)
    # Values from a moment on change; forecasts up to 24 hours later stay, and some after that do not.
    cut = datetime(2023, 12, 31, 12)
    changed = observed.withColumn("val", F.when(F.col("fecha") > cut, F.col("val") * 3).otherwise(F.col("val")))
    again = ozone.forecast(changed, str(tmp_path / "model")).toPandas().sort_values(["id_est", "fecha"])
    later = np.array(first["fecha"] > cut + timedelta(hours=24))
    same = np.isclose(first["predicted"], again["predicted"])
    assert same[~later].all() and not same[later].all()


def test_without_observations_to_learn_from(spark, series, tmp_path):
    late = ozone.observations(spark.createDataFrame(series, OBS)).where("fecha >= timestamp_ntz'2024-01-01'")
    ozone.train(late, str(tmp_path / "model"))
    got = ozone.forecast(late, str(tmp_path / "model")).toPandas()
    assert len(got) and np.isfinite(got["predicted"]).all()
