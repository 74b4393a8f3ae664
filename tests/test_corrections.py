"""Corrections of stored values, on rows that the tests make up."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from aerolake.plans import corrections
from aerolake.sources.store import OBS_SCHEMA, VersionedTable, observation_store

T = [datetime(2020, 12, 31, 20) + timedelta(hours=h) for h in range(10)]  # reaches into 2021
CELLS = "page_id long, row_no int, col_no int, fetched_at timestamp_ntz, variable string, fecha timestamp_ntz, id_est string, outcome string, val float"


def cell(page, fetched, at, station, val, outcome="ok", row=1, variable="cont_co"):
    return page, row, 1, T[fetched], variable, T[at], station, outcome, val


@pytest.fixture()
def store(spark, scratch):
    rows = [(1, T[0], 1.0, "A", "cont_co"), (2, T[0], 2.0, "A", "cont_co"), (2, T[0], 2.0, "A", "cont_co"), (None, T[1], None, "A", "cont_co"),
            (4, T[2], float("nan"), "B", "cont_co"), (5, T[3], 5.0, "B", "cont_co"), (6, T[3], 6.0, None, "cont_co"), (7, T[9], 7.0, "A", "cont_co"),
            (8, T[0], 8.0, "A", "met_tmp"), (9, T[0] + timedelta(minutes=1), 9.0, "A", "cont_co"), (10, T[0], 3.0, "a", "cont_co")]
    table = observation_store(spark, scratch)
    table.append(spark.createDataFrame(rows, OBS_SCHEMA))
    return table


@pytest.fixture()
def cells(spark):
    return spark.createDataFrame([
        cell(1, 1, 0, "A", 9.0), cell(3, 2, 0, "A", 2.0), cell(2, 2, 0, "A", 3.0), cell(4, 5, 0, "A", None, "not_recorded"),
        cell(1, 1, 1, "A", 4.0), cell(1, 1, 1, "A", 4.5, row=2), cell(1, 1, 2, "B", 0.0), cell(1, 1, 3, "B", 5.0), cell(1, 1, 3, None, 1.0),
        cell(1, 1, 9, "A", 7.0), cell(1, 1, 8, "A", 1.0), cell(1, 1, 0, "C", 1.0)], CELLS)


def same(rows):
    """Rows in a fixed order, where NaN equals NaN."""
    return sorted(map(str, map(tuple, rows)))


EXPECTED = [("cont_co", T[0], "A", 2.0, 1, 3), ("cont_co", T[1], "A", 4.5, 1, 1), ("cont_co", T[2], "B", 0.0, 1, 1)]


def test_outdated_rows_take_the_last_published_value(spark, store, cells):
    before = {(r.id, r.fecha, r.id_est, r.variable): r.val for r in store.read().collect()}
    assert sorted(map(tuple, corrections.correct_store(store, cells).collect())) == EXPECTED
    changed = {(1, T[0], "A", "cont_co"): 2.0, (None, T[1], "A", "cont_co"): 4.5, (4, T[2], "B", "cont_co"): 0.0}
    after = store.read().collect()
    assert len(after) == 11 and {(r.id, r.fecha, r.id_est, r.variable): r.val for r in after} == before | changed
    history = store.history(corrections.REPLACED).drop("version").collect()
    assert same(history) == same([(1, T[0], 1.0, "A", "cont_co", 2.0, 3), (None, T[1], None, "A", "cont_co", 4.5, 1), (4, T[2], float("nan"), "B", "cont_co", 0.0, 1)])
    assert corrections.correct_store(store, cells).count() == 0
    assert store.history(corrections.REPLACED).count() == 3


def test_files_without_outdated_rows_stay(store, cells, scratch):
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet") if "_history" not in str(p)}
    before = files()
    corrections.correct_store(store, cells)
    after = files()
    assert before.items() <= after.items()
    assert {str(p.parent.relative_to(scratch)).split("/", 1)[1] for p in after.keys() - before.keys()} == {"variable=cont_co/year=2020"}


def test_a_stopped_correction_leaves_no_history(store, cells, monkeypatch):
    log = VersionedTable._log_path
    monkeypatch.setattr(VersionedTable, "_log_path", lambda self: "nowhere:///log")  # the commit cannot be written
    monkeypatch.setattr(VersionedTable, "_log", lambda self: [])
    with pytest.raises(Exception):
        corrections.correct_store(store, cells)
    monkeypatch.undo()
    assert VersionedTable._log_path is log and store.history(corrections.REPLACED).count() == 0
    assert sorted(map(tuple, corrections.correct_store(store, cells).collect())) == EXPECTED
    assert store.history(corrections.REPLACED).count() == 3


def test_corrected_store_holds_every_published_value(spark, odd, scratch):
    first = corrections.correct_from_pages(spark, odd, scratch).count()
    store = observation_store(spark, f"{scratch}/measurements", base=spark.read.parquet(f"{odd}/measurements.parquet"))
    published = corrections.published_values(corrections.all_cells(spark, odd))
    assert corrections.outdated_rows(store.read(), published).count() == 0
    assert store.read().count() == store.base.count()
    assert corrections.correct_from_pages(spark, odd, scratch).count() == 0
    assert store.history(corrections.REPLACED).select(*corrections.KEY).distinct().count() == first


def test_only_stored_keys_are_compared(store, cells, monkeypatch):
    written, stage = {}, corrections.staged

    def counted(df, job):
        written[job] = stage(df, job)
        return written[job]

    monkeypatch.setattr(corrections, "staged", counted)
    assert sorted(map(tuple, corrections.correct_store(store, cells).collect())) == EXPECTED
    keys = {(r.variable, r.fecha, r.id_est) for r in written["published-values"].collect()}
    assert keys == {("cont_co", T[0], "A"), ("cont_co", T[1], "A"), ("cont_co", T[2], "B"), ("cont_co", T[3], "B"), ("cont_co", T[9], "A")}
