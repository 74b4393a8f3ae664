"""Laws of the lasting store: ids, sources, repeated and stopped runs, and repairs that keep other files."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from aerolake.operators import ids, quality
from aerolake.plans import ingest, load
from aerolake.sources import tables as TB
from aerolake.sources.store import VersionedTable, observation_store, partitions_of
from aerolake.sources.yearly import yearly_file_load_from

KEY = ["variable", "fecha", "id_est"]


def rows(df):
    return sorted(map(str, df.select(*KEY, "val").collect()))


def test_every_source_feeds_one_store(spark, odd, scratch):
    obs = TB.measurements(spark, odd)
    store = observation_store(spark, f"{scratch}/measurements", base=obs)
    yearly = yearly_file_load_from(spark, odd).where("outcome = 'inserted'")
    pages = load.insert_if_absent_from(spark, odd)
    added = ingest.ingest_landing_zone(spark, odd, scratch)
    assert rows(added.where("source = 'yearly'")) == rows(yearly) != []
    assert rows(added.where("source = 'pages'")) == rows(pages.join(yearly, KEY, "left_anti")) != []
    before = {r.variable: r.next_id for r in ids.next_id(obs).collect()}
    found = added.select("variable", "id").collect()
    assert len(set(found)) == len(found) and all(r.id >= before.get(r.variable, 1) for r in found)
    stored = sorted(map(str, store.read().collect()))
    assert len(stored) == obs.count() + len(found)
    # No other job adds anything to the same store, and neither does the same one.
    assert ingest.ingest_landing_zone(spark, odd, scratch).count() == 0
    load.year_backfill_from(spark, odd, root=scratch)
    load.hourly_window_load_from(spark, odd, root=scratch)
    load.monthly_page_load_from(spark, odd, 2026, 6, root=scratch)
    yearly_file_load_from(spark, odd, root=scratch)
    assert sorted(map(str, store.read().collect())) == stored
    assert ids.IdCounter(store).next_ids() == {**before, **{v: n for v, n in ids.IdCounter(store).next_ids().items() if n > before.get(v, 0)}}


@pytest.mark.parametrize("stop_at", ["first append", "after the first append", "second append"])
def test_a_stopped_run_goes_on(spark, odd, scratch, monkeypatch, stop_at):
    expected = rows(ingest.ingest_landing_zone(spark, odd))
    append, calls = VersionedTable.append, []

    def stopped(self, df):
        calls.append(1)
        if stop_at != "first append" and len(calls) == 1:
            append(self, df)
        if stop_at != "second append" or len(calls) == 2:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(VersionedTable, "append", stopped)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        ingest.ingest_landing_zone(spark, odd, scratch)
    monkeypatch.setattr(VersionedTable, "append", append)
    added = ingest.ingest_landing_zone(spark, odd, scratch)
    assert rows(added) == expected
    store = observation_store(spark, f"{scratch}/measurements", base=TB.measurements(spark, odd))
    assert rows(store.added()) == expected
    assert store.added().groupBy("variable", "id").count().where("count > 1 or id is null").count() == 0


def test_the_counter_moves_on_and_never_back(spark, odd, scratch):
    first = {r.variable: r for r in ingest.store_next_ids(spark, odd, scratch).collect()}
    store = observation_store(spark, f"{scratch}/measurements", base=TB.measurements(spark, odd))
    highest = {r.variable: r.m for r in store.read().groupBy("variable").agg(F.max("id").alias("m")).collect()}
    added = {r.variable: r["count"] for r in store.added().groupBy("variable").count().collect()}
    assert {v: r.n_added for v, r in first.items() if r.n_added} == added != {}
    assert all(r.next_id >= r.first_id + r.n_added and r.next_id > (highest[v] or 0) for v, r in first.items())
    again = ingest.store_next_ids(spark, odd, scratch).collect()
    assert {r.variable: (r.first_id, r.n_added, r.next_id) for r in again} == {v: (r.next_id, 0, r.next_id) for v, r in first.items()}


def files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_repairs_write_touched_partitions_only(spark, odd, scratch):
    obs = TB.measurements(spark, odd)
    store = observation_store(spark, scratch, base=None)
    store.append(obs)
    before = files(scratch)
    gone = obs.where("id_est is not null").groupBy("id_est").count().orderBy("count", "id_est").first().id_est
    fallen = store.read().where(F.col("id_est") == gone)
    touched = set(partitions_of(fallen))
    store.rewrite(fallen, lambda part: part.where(~F.col("id_est").eqNullSafe(F.lit(gone))))
    assert sorted(map(str, store.read().collect())) == sorted(map(str, obs.where(~F.col("id_est").eqNullSafe(F.lit(gone))).collect()))
    after = files(scratch)
    assert before.items() <= after.items()
    written = {(f.split("variable=")[1].split("/")[0], int(f.split("year=")[1].split("/")[0])) for f in after.keys() - before.keys()}
    assert written <= touched and len(touched) < len(partitions_of(obs))
    # Rows added after a repair, and a second repair, keep to the same law.
    store.append(obs.where(F.col("id_est") == gone))
    store.rewrite(quality.duplicate_report(store.read()), quality.dedup_keep_first)
    assert store.read().count() == obs.select(*KEY).distinct().count()
    ids.fill_missing_ids(store, store.read().where("id is null"))
    assert store.read().where("id is null").count() == 0 and store.read().count() == obs.select(*KEY).distinct().count()
    assert ids.fill_missing_ids(store, store.read().where("id is null")).groupBy("variable", "id").count().where("count > 1").count() == \
        obs.where("id is not null").groupBy(*KEY).agg(F.min("id").alias("id")).groupBy("variable", "id").count().where("count > 1").count()
