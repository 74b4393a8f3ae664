"""Gaps, source values and refetches against plain Python on rows that the tests make up."""

from datetime import datetime, timedelta

from aerolake.operators.params import ts
from aerolake.plans import audit, load
from aerolake.sources import tables as TB

T = [datetime(2020, 1, 1) + timedelta(hours=h) for h in range(40)]


def test_gaps_and_what_pages_can_fill(spark):
    obs = [(T[h], s, v) for s, v in (("A", "cont_co"), ("B", "cont_co"), ("A", "met_tmp")) for h in (0, 1, 5, 5, 7, 20)]
    obs += [(T[3], None, "cont_co"), (T[3] + timedelta(minutes=1), "A", "cont_co")]
    more = [(T[h], "A", "cont_co") for h in (2, 4, 8, 9, 25)] + [(T[3], "C", "cont_co")]
    schema = "fecha timestamp_ntz, id_est string, variable string"
    got = audit.series_gaps(spark.createDataFrame(obs, schema), spark.createDataFrame(more, schema)).collect()
    gaps = [(2, 4, 3), (6, 6, 1), (8, 19, 12)]
    filled = {("cont_co", "A", 2): 2, ("cont_co", "A", 8): 2}
    assert sorted(map(tuple, got)) == sorted((v, s, T[a], T[b], n, filled.get((v, s, a), 0)) for v, s in (("cont_co", "A"), ("cont_co", "B"), ("met_tmp", "A")) for a, b, n in gaps)


def test_stored_hours_are_found_at_the_ends_of_words(spark):
    hours = [0, 63, 64, 8191, 8192, 440_000, -1, -64]
    at = lambda h: datetime(1970, 1, 1) + timedelta(hours=h)
    obs = spark.createDataFrame([(at(h), "A", "cont_co") for h in hours], "fecha timestamp_ntz, id_est string, variable string")
    asked = sorted({h + d for h in hours for d in (-1, 0, 1)})
    rows = spark.createDataFrame([(at(h), s, "cont_co") for h in asked for s in ("A", "B")] + [(None, "A", "cont_co")], obs.schema)
    got = {(r.fecha, r.id_est) for r in load.mark_stored(rows, obs).where("stored").collect()}
    assert got == {(at(h), "A") for h in hours}


def test_audit_counts_every_source_value_once(spark, odd, scratch):
    counts = audit.store_source_audit(spark, odd, scratch).collect()
    assert all(r.n_source == r.n_missing + r.n_equal + r.n_different > 0 for r in counts)
    assert sum(r.n_missing for r in counts if r.source == "pages") == load.missing_from_store(spark, odd).count()
    assert {r.source for r in counts} == {"pages", "yearly"}
    differing = spark.read.parquet(f"{scratch}/differing")
    assert differing.select("source", *load.KEY).distinct().count() == sum(r.n_different for r in counts)
    assert differing.where("source_val = stored_val").count() == 0


def test_refetches_equal_plain_python(spark):
    # Fetches made up for this test: (page, hour of fetch, station, outcome, value).
    fetches = [(1, 1, "A", "not_recorded", None), (2, 2, "A", "ok", 5.0), (3, 2, "A", "ok", 5.0), (4, 4, "A", "not_recorded", None),
               (1, 1, "B", "not_recorded", None), (2, 2, "B", "not_recorded", None), (2, 2, "B", "bad_value", None),
               (5, 0, "C", "ok", 1.0), (1, 1, "C", "ok", 2.0), (1, 1, "C", "ok", 3.0), (2, 2, "C", "ok", 1.0), (9, 9, "D", "ok", 1.0), (9, 9, "D", "ok", 2.0),
               (3, 3, None, "not_recorded", None), (2, 3, None, "ok", 7.0), (1, 3, None, "not_recorded", None)]
    cells = spark.createDataFrame([(p, T[h], s, o, v) for p, h, s, o, v in fetches], "page_id long, fetched_at timestamp_ntz, id_est string, outcome string, val float")
    cells = cells.selectExpr("*", "'cont_co' AS variable").withColumn("fecha", ts(T[0]))
    got = {r.id_est: tuple(r)[3:] for r in load.refetch_revisions(cells).collect()}
    assert got == {"A": (4, T[2], 1, 1), "B": (2, None, 2, 0), "C": (3, T[0], 0, 3), None: (3, T[3], 1, 1)}


def test_a_fetched_month_is_compared_in_few_packed_rows(spark):
    # Three fetches, made up for this test, of a month at two stations.
    hours = spark.range(720).selectExpr("timestampadd(HOUR, id, TIMESTAMP_NTZ'2020-01-01 00:00:00') AS fecha")
    fetches = spark.createDataFrame([(p, s) for p in (1, 2, 3) for s in "AB"], "page_id long, id_est string").coalesce(1).crossJoin(hours)
    cells = fetches.selectExpr("*", "'cont_co' AS variable", "timestampadd(DAY, page_id, TIMESTAMP_NTZ'2020-02-01 00:00:00') AS fetched_at",
                               "if(page_id = 1, 'not_recorded', 'ok') AS outcome", "if(page_id > 1, float(page_id), null) AS val")
    assert load.fetched_hours(cells).count() <= 24
    got = load.refetch_revisions(cells).drop("fecha").distinct().collect()
    assert sorted(map(tuple, got)) == [("cont_co", s, 3, datetime(2020, 2, 3), 1, 2) for s in "AB"]


def test_parts_of_the_landing_zone_are_read(spark, odd):
    assert load.missing_from_store(spark, odd).join(TB.measurements(spark, odd), load.KEY, "left_semi").count() == 0
