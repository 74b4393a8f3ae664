"""Small reports against results written out, on rows made up for the tests."""

from datetime import datetime

import pytest

from aerolake.functions import registry as R
from aerolake.operators import forecasts, registry_report, schema
from aerolake.plans import load, repair
from aerolake.sources import pages as PG
from aerolake.sources import tables as TB
from aerolake.sources import yearly

NOON = datetime(2025, 3, 1, 12)


@pytest.fixture(scope="module")
def stations(spark):
    rows = [("B1", "Beta", None, 10, 9999), ("A1", "Alfa", "POINT (-99.1 19.4)", None, 9999), ("C1", "Closed", None, 5, 2010),
            ("N1", None, None, 5, 9999), ("U1", "Unknown year", None, 5, None)]
    return spark.createDataFrame(rows, "id string, nombre string, geom string, altitude int, lastyear int")


@pytest.fixture(scope="module")
def obs(spark):
    rows = [(1, NOON, 1.0, "A1", "cont_otres"), (2, NOON, 1.0, "A1", "cont_otres"), (3, datetime(2025, 3, 1, 15), None, "B1", "cont_otres"),
            (4, datetime(2025, 3, 1, 16), 2.0, "A1", "cont_otres"), (5, NOON, 3.0, None, "met_tmp"), (6, NOON, 3.0, "A1", "cont_pmco"), (7, NOON, 3.0, "A1", "other")]
    return spark.createDataFrame(rows, "id long, fecha timestamp_ntz, val float, id_est string, variable string")


def test_variable_registry(obs):
    rows = registry_report.variable_registry(obs).collect()
    assert sorted((r.parameter, r.variable) for r in rows) == sorted(R.PARAMETER_TO_VARIABLE)
    assert {r.variable: r.n_rows for r in rows if r.n_rows} == {"cont_otres": 4, "met_tmp": 1, "cont_pmco": 1}
    found = {r.variable: (r.kind, r.short, r.label) for r in rows}
    assert found["cont_pmco"] == ("cont", "pmco", None) and found["met_wdr"] == ("met", "wdr", "Wind direction (WDR)")


def test_columns_by_table(spark, stations, obs):
    got = [tuple(r) for r in schema.columns_by_table(spark, {"stations": stations, "measurements": obs}).collect()]
    assert got == [("measurements", 5, ["id", "fecha", "val", "id_est", "variable"]), ("stations", 5, ["id", "nombre", "geom", "altitude", "lastyear"])]


def test_yearly_file_list(spark):
    paths = ["a/contaminantes_2001.csv", "a/contaminantes_2001.csv", "b/contaminantes_2001.csv", "meteorología_2002.csv", "a/meteorologia_2001.csv", "a/contaminantes_2001.csv.bak"]
    lines = spark.createDataFrame([(p, i, "x") for i, p in enumerate(paths)], "file_path string, line_no int, line string")
    assert [tuple(r) for r in yearly.yearly_file_list(lines, 2001, 2002).collect()] == [
        ("cont", 2001, "contaminantes_2001.csv", 2, 3), ("cont", 2002, "contaminantes_2002.csv", 0, 0),
        ("met", 2001, "meteorología_2001.csv", 0, 0), ("met", 2002, "meteorología_2002.csv", 1, 1)]


@pytest.fixture(scope="module")
def forecast_rows(spark):
    """Ozone forecasts with values in their first two horizons alone."""
    hours = [forecasts.horizon_column(h) for h in forecasts.HORIZONS]
    rows = [(1, "A1", 1.0, 10.0, 1.0), (2, "A1", 2.0, 20.0, None), (3, "A1", 6.5, 99.0, 99.0), (4, "A1", None, 60.0, 4.0), (5, "B1", 6.5, 7.0, 7.0)]
    data = [("forecast_otres", i, NOON, s, t, a, b, *[None] * (len(hours) - 2)) for i, s, t, a, b in rows]
    return spark.createDataFrame(data, "variable string, id long, fecha timestamp_ntz, id_est string, id_tipo_pronostico double, " + ", ".join(f"{h} float" for h in hours))


@pytest.fixture(scope="module")
def types(spark):
    return spark.createDataFrame([(1,), (2,), (6,)], "id int")


def test_forecast_type_repair(forecast_rows, types):
    report, same = repair.forecast_type_repair(forecast_rows, types)
    assert [tuple(r) for r in report.collect()] == [("forecast_otres", 5, 1, 2, 5)] and same.count() == 5
    dropped, kept = repair.forecast_type_repair(forecast_rows, types, "drop")
    assert [tuple(r) for r in dropped.collect()] == [("forecast_otres", 5, 1, 2, 3)]
    assert sorted(r.id for r in kept.collect()) == [1, 2, 4] and kept.columns == forecast_rows.columns
    with pytest.raises(ValueError):
        repair.forecast_type_repair(forecast_rows, types, "other")


def test_stored_forecasts_lose_orphans_once(spark, sf01, scratch):
    first = repair.forecast_type_repair_from(spark, sf01, "drop", scratch).collect()
    again = repair.forecast_type_repair_from(spark, sf01, "drop", scratch).collect()
    assert sum(r.orphan_rows for r in first) > 0 == sum(r.orphan_rows for r in again)
    assert {r.variable: r.rows_out for r in first} == {r.variable: r.rows_in for r in again}


def test_horizon_fill(forecast_rows, types):
    filled = {r.id: r for r in forecasts.horizon_fill(forecast_rows, types).collect()}
    assert len(filled) == 5
    for i in (1, 2, 3, 4):  # all of one station and hour; the unknown type counts for none of them
        r = filled[i]
        assert (r.min_hour_p01, r.max_hour_p01, r.avg_hour_p01) == (10, 60, 30)
        assert (r.min_hour_p02, r.max_hour_p02, r.avg_hour_p02, r.avg_hour_p03) == (1, 4, 2.5, None)
    assert filled[5].avg_hour_p01 is None and filled[5].hour_p01 == 7


def test_load_counts_and_lateness(spark, odd):
    """Both reports against a loop over the cells in the order of their arrival."""
    cells = PG.page_cells(TB.hourly_pages(spark, odd), TB.stations(spark, odd))
    stored = {(r.variable, r.fecha, r.id_est) for r in TB.measurements(spark, odd).collect()}
    counts, late = {}, set()
    rows = cells.select(*load.KEY, *load.ARRIVAL, "outcome").collect()
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in load.ARRIVAL)):
        key, outcome = (r.variable, r.fecha, r.id_est), r.outcome
        if outcome == "ok":
            outcome = "duplicate" if key in stored else "inserted"
            if outcome == "inserted":
                stored.add(key)
                late.add((*key, r.page_id, (r.fetched_at - r.fecha).total_seconds() // 3600))
        found = counts.setdefault(r.variable, dict.fromkeys([*load.OUTCOMES, "total"], 0))
        found[outcome] += 1
        found["total"] += 1
    assert len(late) > 100
    assert {r.variable: {k: v for k, v in r.asDict().items() if k != "variable"} for r in load.load_stats_from(spark, odd).collect()} == counts
    got = [tuple(r) for r in load.late_arrivals_from(spark, odd).collect()]
    assert len(got) == len(late) and set(got) == late
