"""Loads that are stopped, repeated, or read tables stored as folders."""

import pytest
from pyspark.sql import functions as F

from aerolake.operators import forecasts
from aerolake.operators.availability import availability_matrix
from aerolake.plans import load
from aerolake.sources import tables as TB
from aerolake.sources.store import VersionedTable, observation_store, plain_table
from aerolake.sources.yearly import yearly_file_load_from
from aerolake.streaming import pages_stream as PS


@pytest.fixture(scope="module")
def parts(spark, odd, tmp_path_factory):
    """The odd tables, each as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("stations", "measurements", "hourly_pages", "yearly_lines"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stop_at", ["before the append", "after the append"])
def test_stopped_stream_ends_like_one_load(spark, parts, scratch, monkeypatch, stop_at):
    expected = load.insert_if_absent_from(spark, parts).count()
    assert expected > 0
    append = VersionedTable.append

    def stopped(self, rows):
        if stop_at == "after the append":
            append(self, rows)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(VersionedTable, "append", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        PS.availability_stream_update_from(spark, parts, scratch)
    monkeypatch.setattr(VersionedTable, "append", append)
    counts = PS.availability_stream_update_from(spark, parts, scratch)
    store = observation_store(spark, f"{scratch}/measurements", base=TB.measurements(spark, parts))
    assert PS.added_rows(store).count() == expected
    assert sorted(map(str, counts.collect())) == sorted(map(str, availability_matrix(store.read()).collect()))


def test_repeated_loads_add_nothing(spark, parts, scratch):
    pages = load.PG.page_keys(TB.hourly_pages(spark, parts)).where("valid and variable is not null")
    year, month = pages.groupBy("year", "month").count().orderBy(F.desc("count")).first()[:2]
    store = observation_store(spark, f"{scratch}/measurements", base=TB.measurements(spark, parts))
    jobs = [lambda: load.monthly_page_load_from(spark, parts, year, month, root=scratch), lambda: load.hourly_window_load_from(spark, parts, root=scratch),
            lambda: yearly_file_load_from(spark, parts, root=scratch), lambda: load.year_backfill_from(spark, parts, root=scratch)]
    rejected = lambda: spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/loads/month-{year}-{month:02d}/quarantine").count()
    first = [job().count() for job in jobs]
    rows, bad = store.read().count(), rejected()
    assert rows > TB.measurements(spark, parts).count()
    again = [job().count() for job in jobs]
    assert (store.read().count(), rejected()) == (rows, bad)
    assert first[0] == again[0] > 0 and first[3] == again[3] > 0


def test_backfill_skips_finished_months(spark, odd, scratch, monkeypatch):
    whole = load.year_backfill_from(spark, odd)
    expected = sorted(map(tuple, whole.collect()))
    years = sorted({r[0] for r in expected})
    assert len(years) > 2
    # A run over the first years, then one over all that is stopped before its decision, and its restart.
    load.year_backfill_from(spark, odd, years[0], years[1], root=scratch)
    parsed, decide = [], load.first_arrivals
    parse = load.PG.page_cells

    def counted(pages, stations):
        parsed.append({r[0] for r in load.PG.page_keys(pages).select("year").distinct().collect()})
        return parse(pages, stations)

    def stopped(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(load.PG, "page_cells", counted)
    monkeypatch.setattr(load, "first_arrivals", stopped)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        load.year_backfill_from(spark, odd, root=scratch)
    monkeypatch.setattr(load, "first_arrivals", decide)
    assert sorted(map(tuple, load.year_backfill_from(spark, odd, root=scratch).collect())) == expected
    assert not set(years[:2]) & (parsed[0] | parsed[1])
    assert sorted(map(tuple, load.year_backfill_from(spark, odd, root=scratch).collect())) == expected
    assert len(parsed) == 2  # the last run had nothing to load
    store = observation_store(spark, f"{scratch}/measurements", base=TB.measurements(spark, odd))
    assert PS.added_rows(store).count() == sum(r[3] for r in expected)


def test_filters_do_not_repeat_the_parser(spark, odd):
    cells = load.all_cells(spark, odd).where("fecha > timestamp_ntz'2020-01-01' and time_outcome is null")
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert max([line.count("regexp") + line.count("split(") for line in plan.splitlines() if "Filter" in line] or [0]) <= 12


def test_forecast_type_cascade_again_removes_nothing(spark, sf01, tmp_path):
    types = f"{sf01}/forecast_types.parquet"
    first = forecasts.cascade_delete_forecast_type_from(spark, sf01, root=str(tmp_path))
    left = first.count()
    assert first.where("id_tipo_pronostico = 5").count() == 0
    assert left < spark.read.parquet(f"{sf01}/forecasts.parquet").count()
    assert forecasts.cascade_delete_forecast_type_from(spark, sf01, root=str(tmp_path)).count() == left
    kept = plain_table(spark, f"{tmp_path}/forecast_types", spark.read.parquet(types)).read()
    assert {r.id for r in kept.collect()} == {r.id for r in spark.read.parquet(types).collect()} - {5.0}


@pytest.mark.parametrize("stored_as", ["file", "folder"])
def test_stream_reads_a_file_or_a_folder(spark, odd, parts, scratch, stored_as):
    folder = {"file": odd, "folder": parts}[stored_as]
    assert PS.page_stream_load_from(spark, folder, scratch).count() == load.insert_if_absent_from(spark, folder).count() > 0
