"""Trends and filled maps against plain Python on rows that the tests make up."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean, median

import pytest

from aerolake.operators import ozone_maps, trends

OBS = "id long, fecha timestamp_ntz, val float, id_est string, variable string"


@pytest.fixture(scope="module")
def measured():
    """Some hours of several years at two stations; one series has a single year, and one only different months."""
    rng = random.Random(3)
    rows = [(k, datetime(rng.choice([1999, 2004, 2005, 2011]), rng.randint(1, 4), rng.randint(1, 28), rng.randint(0, 23)),
             float(rng.randint(0, 90)), rng.choice(["AA1", "zz"]), rng.choice(["cont_co", "cont_otres"])) for k in range(300)]
    return rows + [(900 + m, datetime(2000, m, 1), 5.0, "BB2", "cont_co") for m in (1, 2)] + [(910 + m, datetime(2000 + m, m, 1), 5.0, "CC3", "cont_co") for m in (1, 2)] + [
        (1, datetime(2000, 1, 1), 5.0, None, "cont_co"), (1, datetime(2000, 1, 1), 5.0, "AA1", "met_tmp"), (2, datetime(2001, 1, 1), 9.0, "AA1", "met_tmp"),
        (3, datetime(2000, 1, 1), float("inf"), "BB2", "cont_co"), (4, datetime(2009, 1, 1), None, "BB2", "cont_co")]


def expected_trends(rows):
    hours, months = {}, defaultdict(list)
    for i, t, v, s, variable in sorted(rows, key=lambda r: -r[0]):
        if s and v is not None and math.isfinite(v) and variable.startswith("cont"):
            hours[variable, s, t] = v
    for (variable, s, t), v in hours.items():
        months[variable, s, t.month, t.year].append(v)
    slopes = defaultdict(list)
    for (variable, s, month, year), values in months.items():
        for (variable2, s2, month2, later), others in months.items():
            if (variable, s, month) == (variable2, s2, month2) and later > year:
                slopes[variable, s].append((mean(others) - mean(values)) / (later - year))
    return {k: (len(v), pytest.approx(median(v))) for k, v in slopes.items()}


def trends_of(spark, rows):
    return {(r.variable, r.id_est): (r.n_slopes, r.slope_per_year) for r in trends.pollutant_trends(spark.createDataFrame(rows, OBS)).collect()}


def test_trends_are_median_slopes(spark, measured):
    got = trends_of(spark, measured)
    assert len(got) == 4 and got == expected_trends(measured)
    raised = [(i, t, v + 40 if v is not None and t.month == 2 else v, s, variable) for i, t, v, s, variable in measured]
    assert trends_of(spark, raised) == {k: (n, pytest.approx(slope)) for k, (n, slope) in got.items()}


def apart(a, b):
    """Distance on the unit sphere, from the angle between two vectors."""
    x, y = ([math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)), math.sin(math.radians(lat))] for lon, lat in (a, b))
    cross = [x[1] * y[2] - x[2] * y[1], x[2] * y[0] - x[0] * y[2], x[0] * y[1] - x[1] * y[0]]
    return math.atan2(math.hypot(*cross), sum(p * q for p, q in zip(x, y)))


def test_holes_are_filled_from_the_other_stations(spark):
    points = {"A": (-99.1, 19.4), "B": (-99.2, 19.5), "C": (-99.1, 19.4), "D": (-98.9, 19.2), "E": (170.0, -80.0), "R": (-99.3, 19.3)}
    stations = [(k, f"POINT({x} {y})" if k != "B" else f"POINT ({x} {y})", 3000 if k == "R" else 3001) for k, (x, y) in points.items()]
    stations += [("N", None, 3001), ("X", "POINT(NaN 1)", 3001), ("Y", "somewhere", None)]
    start = datetime(2020, 1, 1)
    seen = {0: "AR", 1: "ABCDE", 2: "D", 3: "BDN", 4: "N", 5: "ACE", 6: "BDER", 7: "Rq"}
    observed = {(h, s): float(10 * h + ord(s) % 7) for h, names in seen.items() for s in names}
    got = ozone_maps.fill_map(
        spark.createDataFrame([(s, start + timedelta(hours=h), v) for (h, s), v in observed.items()], "id_est string, fecha timestamp_ntz, val float"),
        spark.createDataFrame(stations, "id string, geom string, lastyear int")).collect()
    expected = {}
    for h in seen:
        known = {s: v for (g, s), v in observed.items() if g == h and s in points}
        for goal in set("ABCDE") - known.keys() if known else ():
            here = [v for s, v in known.items() if points[s] == points[goal]]
            weights = {s: 1 / apart(points[s], points[goal]) ** 2 for s in known} if not here else {}
            expected[start + timedelta(hours=h), goal] = (pytest.approx(mean(here) if here else sum(weights[s] * known[s] for s in known) / sum(weights.values()), rel=1e-6), len(known))
    assert {(r.fecha, r.id_est): (r.val, r.n_stations) for r in got} == expected and len(got) == len(expected)


def test_no_stations_or_no_rows(spark):
    stations = spark.createDataFrame([("A", "POINT(1 2)", 3001)], "id string, geom string, lastyear int")
    observed = spark.createDataFrame([("A", datetime(2020, 1, 1), 1.0)], "id_est string, fecha timestamp_ntz, val float")
    assert ozone_maps.fill_map(observed, stations.limit(0)).count() == ozone_maps.fill_map(observed.limit(0), stations).count() == 0
    assert trends.pollutant_trends(spark.createDataFrame([], OBS)).count() == 0


def test_rows_travel_once_for_trends(spark, measured):
    plan = trends.pollutant_trends(spark.createDataFrame(measured, OBS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
