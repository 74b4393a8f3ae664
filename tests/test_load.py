"""Laws of the insert-if-absent load, the stream and the repairs."""


from pyspark.sql import functions as F

from aerolake.operators import ids as IDS
from aerolake.operators import quality as Q
from aerolake.plans import load as L
from aerolake.plans import repair
from aerolake.sources import pages as PG
from aerolake.sources import tables as TB
from aerolake.sources.store import observation_store
from aerolake.streaming import pages_stream as PS
from comparing import canon


def _rows(df, cols=("variable", "fecha", "id_est", "val")):
    return canon(df.select(*cols).toPandas())


def test_insert_if_absent_laws(spark, odd, scratch):
    obs = TB.measurements(spark, odd)
    store = observation_store(spark, f"{scratch}/m", base=obs)
    cells = PG.page_cells(TB.hourly_pages(spark, odd), TB.stations(spark, odd))
    first = L.load_cells(spark, cells, store, f"{scratch}/r1")
    added = first.added()
    n_added = added.count()
    assert n_added > 0
    # keys unique, absent from the original store
    assert added.select("variable", "fecha", "id_est").distinct().count() == n_added
    assert added.join(obs, ["variable", "fecha", "id_est"], "left_semi").count() == 0
    # every cell has one outcome; inserted cells are exactly the added rows
    out = first.outcomes()
    assert out.count() == cells.count()
    assert out.where("outcome = 'inserted'").count() == n_added
    # a rerun of the same batch appends nothing
    again = L.load_cells(spark, cells, store, f"{scratch}/r2")
    assert again.inserted.count() == 0
    assert store.read().count() == obs.count() + n_added
    # first arrival wins: each added value is the value of its first ok cell
    ok = cells.where("outcome = 'ok'")
    first_val = ok.groupBy("variable", "fecha", "id_est").agg(
        F.min(F.struct("fetched_at", "page_id", "row_no", "col_no", "val")).alias("f"))
    exp = first_val.select("variable", "fecha", "id_est", F.col("f.val").alias("val")).join(
        obs, ["variable", "fecha", "id_est"], "left_anti")
    assert _rows(added) == _rows(exp)


def test_pieces_in_arrival_order_equal_one_batch(spark, odd, scratch):
    obs = TB.measurements(spark, odd)
    cells = PG.page_cells(TB.hourly_pages(spark, odd), TB.stations(spark, odd))
    one = L.load_cells(spark, cells, observation_store(spark, f"{scratch}/a", base=obs), f"{scratch}/ra").added()
    store = observation_store(spark, f"{scratch}/b", base=obs)
    cut = cells.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    L.load_cells(spark, cells.where(F.col("fetched_at") <= cut), store, f"{scratch}/rb1")
    L.load_cells(spark, cells.where(F.col("fetched_at") > cut), store, f"{scratch}/rb2")
    assert _rows(PS.added_rows(store)) == _rows(one)


def test_stream_equals_batch(spark, odd, scratch):
    """Pages split into several landed files, loaded by the stream in several
    micro-batches, then the stream restarted: same rows as one batch load."""
    obs = TB.measurements(spark, odd)
    pages = TB.hourly_pages(spark, odd)
    landing = f"{scratch}/landing"
    pages.repartition(4, "page_id").write.parquet(landing)
    store = observation_store(spark, f"{scratch}/s", base=obs)
    PS.run_page_stream(spark, landing, TB.stations(spark, odd), store, f"{scratch}/stream",
                       max_files_per_trigger=1)
    PS.run_page_stream(spark, landing, TB.stations(spark, odd), store, f"{scratch}/stream",
                       max_files_per_trigger=1)
    streamed = PS.added_rows(store)
    batch = L.load_cells(spark, PG.page_cells(pages, TB.stations(spark, odd)),
                         observation_store(spark, f"{scratch}/b", base=obs), f"{scratch}/rb").added()
    assert _rows(streamed) == _rows(batch)


def test_dedup_and_ids_laws(spark, odd):
    obs = TB.measurements(spark, odd)
    d = Q.dedup_keep_first(obs)
    n = d.count()
    assert d.select("variable", "fecha", "id_est").distinct().count() == n
    mins = obs.groupBy("variable", "fecha", "id_est").agg(F.min("id").alias("m"))
    j = d.join(mins, ["variable", "fecha", "id_est"])
    assert j.where(~F.col("id").eqNullSafe(F.col("m"))).count() == 0
    filled = IDS.assign_ids(obs)
    assert filled.count() == obs.count() and filled.where("id is null").count() == 0
    old = obs.where("id is not null").select("variable", "id")
    new = filled.exceptAll(obs.where("id is not null").select(*filled.columns))
    assert new.count() == obs.where("id is null").count()
    assert new.join(old, ["variable", "id"], "left_semi").count() == 0
    assert new.groupBy("variable", "id").count().where("count > 1").count() == 0


def test_drop_and_cascade_laws(spark, odd):
    obs, st = TB.measurements(spark, odd), TB.stations(spark, odd)
    kept = Q.drop_orphans(obs, st)
    removed = obs.exceptAll(kept)
    assert kept.count() + removed.count() == obs.count()
    assert removed.where("id_est is null").count() == 0
    gone = Q.retired_codes(st)
    c = Q.cascade_delete(obs, gone)
    assert c.count() + obs.join(gone, obs.id_est == gone.sid, "left_semi").count() == obs.count()


def test_table_repair_drop_is_clean(spark, odd):
    obs, st = TB.measurements(spark, odd), TB.stations(spark, odd)
    summary, repaired = repair.table_repair(obs, st, "drop")
    kc = Q.key_check(repaired, st).collect()
    assert all(r.unique_ok and r.primary_ok and r.orphan_rows == 0 for r in kc)
    s = {r.variable: r for r in summary.collect()}
    counts = {r.variable: r["count"] for r in repaired.groupBy("variable").count().collect()}
    assert all(s[v].rows_out == counts.get(v, 0) for v in s)
