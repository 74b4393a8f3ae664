"""Whole pages are loaded packed, with the same result as their single cells."""

from datetime import datetime

from aerolake.plans import load
from aerolake.sources import pages as PG
from aerolake.sources.store import OBS_SCHEMA, observation_store

URL = "https://example.org/?parametro=O3&anio=2020&qmes=1"


def page(number, header, rows, url=URL):
    """A saved page, made up for the test."""
    line = lambda cells: "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    body = "<table><tr><td>O3</td></tr>" + "".join(map(line, [["Fecha", "Hora", *header], *rows])) + "</table>"
    return number, url, datetime(2020, 2, 1 + number), body.encode()


def rows(df):
    return sorted(map(str, df.collect()))


def test_pages_load_like_their_cells(spark, scratch):
    day = "31-01-2020"
    pages = spark.createDataFrame([
        page(1, ["AAA", "BBB", "AAA"], [[day, 1, "", 2, 3], [day, 1, 4, "<5", 5], [day, 2, "nr", 6, ""], [day, 25, 1, 1, 1]]),  # a station twice, an hour twice
        page(2, ["BBB", "XXX"], [[day, 1, 7, 8], [day, 2, 9, 9], ["01-02-2020", 5, 10, 10]]),
        page(3, ["AAA"], [[day, h, h] for h in range(1, 25)]),
        page(4, ["AAA"], []),
        page(5, ["AAA"], [[day, 3, 1]], URL.replace("O3", "unknown")),
    ], "page_id long, url string, fetched_at timestamp_ntz, body binary")
    stations = spark.createDataFrame([("AAA",), ("BBB",)], "id string")
    stored = spark.createDataFrame([(1, datetime(2020, 1, 31, 2), 1.0, "BBB", "cont_otres"), (2, datetime(2020, 1, 31, 7), None, "AAA", "cont_otres"),
                                    (3, datetime(2020, 1, 31, 8, 30), 1.0, "AAA", "cont_otres"), (None, datetime(2020, 1, 31, 9), 1.0, None, "cont_otres")], OBS_SCHEMA)
    store = lambda name: observation_store(spark, f"{scratch}/{name}", base=stored)
    cells = load.load_cells(spark, PG.page_cells(pages, stations), store("a"), f"{scratch}/cells")
    packed = load.load_pages(spark, pages, stations, store("b"), f"{scratch}/pages")
    place = [*load.KEY, *load.ARRIVAL, "val"]
    assert rows(packed.inserted.select(place)) == rows(cells.inserted.select(place)) != []
    names = ["page_id", "row_no", "col_no", *load.KEY, "outcome"]
    assert rows(packed.outcomes().select(names)) == rows(cells.outcomes().select(names))
    for key in ("variable", "page_id"):
        assert rows(packed.counts([key], load.OUTCOMES)) == rows(cells.counts([key], load.OUTCOMES))
    assert load.load_pages(spark, pages, stations, store("b"), f"{scratch}/again").inserted.count() == 0


def test_hours_stay_taken_between_batches(spark):
    """A month that is fetched all the time comes to its task in many batches."""
    fetches = [("cont_otres", "AAA", 0, datetime(2020, 1, 1 + n), n, 2, [1, 2 + n], [0, 1 + n], [float(n), float(n)]) for n in range(20)]
    series = spark.createDataFrame(fetches, "variable string, id_est string, block int, fetched_at timestamp_ntz, page_id long, col_no int, "
                                            "rows array<int>, hours array<smallint>, vals array<float>")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        found = load.first_fetches(series).select("page_id", "row_no", "val").collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, found)) == sorted([(0, 1, 0.0), *((n, 2 + n, float(n)) for n in range(20))])


def test_first_cells_stay_packed(spark):
    """The choice hands on a row for each fetch that brings something, not for each cell, and numbers the cells without gaps in a task."""
    fetches = [("cont_otres", "AAA", 0, datetime(2020, 1, 1 + n), n, 2, list(range(1, 501)), list(range(n, n + 500)), [float(n)] * 500) for n in range(3)]
    series = spark.createDataFrame(fetches, "variable string, id_est string, block int, fetched_at timestamp_ntz, page_id long, col_no int, "
                                            "rows array<int>, hours array<smallint>, vals array<float>")
    stored = spark.createDataFrame([(1, datetime(1970, 1, 1, 5), 1.0, "AAA", "cont_otres"), (2, datetime(1970, 1, 21, 21), 1.0, "AAA", "cont_otres")], OBS_SCHEMA)
    found = load.first_series(series, stored).orderBy("page_id").collect()
    assert [(r.page_id, len(r.rows)) for r in found] == [(0, 499), (1, 1)]  # hour 501 is stored
    assert found[1]._row - found[0]._row == 499
    assert (found[0].hours, found[1].rows, found[1].vals) == ([h for h in range(500) if h != 5], [500], [1.0])
