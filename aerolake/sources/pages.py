"""Saved source pages: request keys, the wide hourly table, long cells.

A page is the answer to one request for a variable and month. Its first HTML
table has a title row, then a header row `Fecha, Hora, <station codes>`, then
one row per day and hour. Station columns differ between pages, so pages are
turned into long cells (one per station and row) rather than wide frames.

A page is processed where it lies, with no shuffle. Its table is split once into a
grid: the distinct cell texts, and for each station column the number of the text in
each row. A month of hours has few distinct texts, so Spark expressions read every
text once for each page, and cells only look up the result. Bodies are decoded as
Windows-1252, falling back to Latin-1 when a byte is undefined in Windows-1252.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import cells as C
from aerolake.functions import registry as R
from aerolake.functions import timeparse as TP
from aerolake.operators.params import ts

UNKNOWN_VARIABLE = "unknown_variable"
UNKNOWN_STATION = "unknown_station"

EPOCH = datetime(1970, 1, 1)


def key_columns(url: Column) -> list[Column]:
    """Request keys of a page URL: parameter, year, month, variable, valid."""
    def q(key):
        return F.try_parse_url(url, F.lit("QUERY"), F.lit(key))
    year_txt, month_txt = q("anio"), q("qmes")
    year = F.when(year_txt.rlike("^[0-9]{4}$"), year_txt.cast("int"))
    month_i = F.when(month_txt.rlike("^[0-9]{1,2}$"), month_txt.cast("int"))
    month = F.when(month_i.between(1, 12), month_i)
    parameter = F.lower(q("parametro"))
    variable = R.variable_of_parameter(parameter)
    valid = variable.isNotNull() & year.isNotNull() & month.isNotNull()
    return [parameter.alias("parameter"), year.alias("year"), month.alias("month"),
            variable.alias("variable"), valid.alias("valid")]


def page_keys(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, parameter, year, month, variable, valid."""
    return pages.select("page_id", *key_columns(F.col("url")))


#: Pages that one task reads; a month of hours at all stations has about 20,000 cells.
PAGES_PER_TASK = 200


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages evenly to tasks, the fetches of one URL next to each other.

    Files of saved pages have few row groups, and a row group is read by one task. Neighbouring
    fetches show mostly the same hours, so an aggregate by hour shrinks them before its shuffle;
    a URL that is fetched over and over is still split between tasks.
    """
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, -(-pages.count() // PAGES_PER_TASK))
    return pages.repartitionByRange(tasks, "url", "fetched_at", "page_id")


def page_grids(pages: DataFrame) -> DataFrame:
    """One row per page with its keys and the grid of its first table.

    Columns: page_id, url, fetched_at, parameter, year, month, variable, valid, has_table,
    header (texts of the header row), and the distinct texts of the data rows with their
    places: fechas and row_fechas for the first cell of each row, horas and row_horas for the second,
    texts and columns for the station cells, column by column. The place of a cell that a row lacks is -1.
    Texts are trimmed, inner tags removed, empty as null. Pages that were parsed before stay as they are.
    """
    if "row_fechas" in pages.columns:
        return pages
    table_open, table_close = re.compile(rb"(?i)<table\b[^>]*>"), re.compile(rb"(?i)</table\s*>")
    row_open, row_close = re.compile(rb"<[tT][rR]\b[^>]*>"), re.compile(rb"</[tT][rR]\s*>")
    cell_open, tag = re.compile(rb"<[tT][dDhH]\b[^>]*>"), re.compile(rb"<[/!a-zA-Z][^>]*>")
    row_tag = re.compile(rb"(?i)<(?:/?tr|t[dh])")
    undefined = [b"\x81", b"\x8d", b"\x8f", b"\x90", b"\x9d"]  # in Windows-1252

    def table_of(body: bytes) -> bytes:
        start = table_open.search(body)
        if not start:
            return b""
        end = table_close.search(body, start.end())
        return body[start.end():end.start() if end else len(body)]

    def cells_of(row: bytes) -> list[bytes]:
        return cell_open.split(row_close.split(row, 1)[0])[1:]

    def even_rows(data: bytes, width: int) -> tuple[list[bytes], np.ndarray] | None:
        """The distinct cells of the data rows and their numbers by row, if all row and cell tags are plain and all rows equally long.

        Then one split finds all cells, and only the distinct ones are looked at: the last cell of a row holds the end of the row too.
        """
        cells = pc.split_pattern(pa.array([data], pa.binary()), b"<td>").flatten()
        coded = cells[1:].dictionary_encode()
        distinct, codes = [c.partition(b"</tr>") for c in coded.dictionary.to_pylist()], coded.indices.to_numpy()
        ends = np.array([bool(end) for _, end, _ in distinct], bool)[codes] if len(codes) else codes
        size = int(ends.argmax()) + 1 if len(codes) else 0
        if size < width or len(codes) % size or not np.array_equal(np.flatnonzero(ends), np.arange(size - 1, len(codes), size)):
            return None
        opened = np.array([b"<tr>" in after for _, _, after in distinct])[codes[size - 1::size]]
        if not opened[:-1].all() or opened[-1] or any(row_tag.search(c + after.replace(b"<tr>", b"", 1)) for c, _, after in [(cells[0].as_py(), b"", b""), *distinct]):
            return None
        numbers: dict[bytes, int] = {}
        number = np.array([numbers.setdefault(c, len(numbers)) for c, _, _ in distinct])
        return list(numbers), number[codes].reshape(-1, size)[:, :width]

    def grid(body: bytes) -> tuple:
        encoding = "latin-1" if any(b in body for b in undefined) else "cp1252"

        def texts(cells: list[bytes | None]) -> list[str | None]:
            return [tag.sub(b"", c).decode(encoding).strip(" \t\n\x0b\f\r\xa0") or None if c else None for c in cells]

        rows = row_open.split(table_of(body), 3)[1:]  # title, header, data rows
        header = texts(cells_of(rows[1])) if len(rows) > 1 else []
        width = max(len(header), 2)
        even = even_rows(rows[2], width) if len(rows) > 2 else ([], np.empty((0, width), int))
        if even is None:
            data = map(cells_of, row_open.split(rows[2]))
            coded = pa.array([c for r in data for c in (r[:width] if len(r) >= width else r + [None] * (width - len(r)))], pa.binary()).dictionary_encode()
            even = coded.dictionary.to_pylist(), coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).reshape(-1, width)
        distinct, numbers = even
        found = [len(rows) > 1, header]
        by_column = numbers.T
        for part in (by_column[0], by_column[1], by_column[2:]):
            used = np.zeros(len(distinct) + 1, bool)
            used[part] = True
            used[-1] = False  # the number -1 of a missing cell
            places = np.where(used, np.cumsum(used) - 1, -1).astype(np.int32)[part]
            found += [texts([distinct[n] for n in np.flatnonzero(used)]), places if part.ndim == 1 else list(places)]
        return tuple(found)

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, places = pa.list_(pa.string()), pa.list_(pa.int32())
        types = {"has_table": pa.bool_(), "header": texts, "fechas": texts, "row_fechas": places, "horas": texts, "row_horas": places,
                 "texts": texts, "columns": pa.list_(places)}
        keys = ["page_id", "url", "fetched_at"]
        for batch in batches:
            found = list(zip(*(grid(body.as_py()) for body in batch.column("body")))) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *map(pa.array, found, types.values())], [*keys, *types])

    split = spread(pages.select("page_id", "url", "fetched_at", "body")).mapInArrow(
        grids, "page_id long, url string, fetched_at timestamp_ntz, has_table boolean, header array<string>, fechas array<string>, row_fechas array<int>, "
               "horas array<string>, row_horas array<int>, texts array<string>, columns array<array<int>>")
    return split.select("page_id", "url", "fetched_at", *key_columns(F.col("url")), *split.columns[3:])


def page_inventory(pages: DataFrame) -> DataFrame:
    return page_grids(pages).select(
        "page_id", "variable", "year", "month", "fetched_at", "has_table",
        F.greatest(F.size("header") - 2, F.lit(0)).cast("int").alias("n_stations"), F.size("row_fechas").alias("n_rows"))


def with_times(grids: DataFrame) -> DataFrame:
    """Grids with `times`: for each data row raw_fecha, raw_hora, day_start, hour, fecha and time_outcome (bad_date / bad_hour / null)."""
    day = lambda text: F.struct(text.alias("raw_fecha"), TP.dmy_dashed_start(text).alias("day_start"))
    hour = lambda text: F.struct(text.alias("raw_hora"), TP.source_hour(text).alias("hour"))

    def time(day_place: Column, hour_place: Column) -> Column:
        d, h = F.get("_days", day_place), F.get("_hours", hour_place)
        return F.struct(d["raw_fecha"].alias("raw_fecha"), h["raw_hora"].alias("raw_hora"), d["day_start"].alias("day_start"), h["hour"].alias("hour"),
                        TP.shift_hour(d["day_start"], h["hour"]).alias("fecha"), TP.time_outcome(d["day_start"], h["hour"]).alias("time_outcome"))

    # As a one-row generator: Catalyst would inline the two arrays into the work of every row.
    read = F.struct(F.transform("fechas", day).alias("_days"), F.transform("horas", hour).alias("_hours"))
    return grids.select("*", F.inline(F.array(read))).withColumn("times", F.zip_with("row_fechas", "row_horas", time))


def page_rows(pages: DataFrame) -> DataFrame:
    """Data rows of every page's table, numbered from 1 after the header.

    Columns: page_id, fetched_at, variable, year, month, header, row_no, raw_fecha,
    raw_hora, day_start, hour, fecha, time_outcome (bad_date / bad_hour / null).
    """
    keep = ["page_id", "fetched_at", "variable", "year", "month", "header"]
    r = with_times(page_grids(pages)).select(*keep, F.posexplode("times").alias("pos", "times"))
    return r.select(*keep, (F.col("pos") + 1).cast("int").alias("row_no"), "times.*")


def page_cells(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Long cells: one row per data row and station column, with outcome. Of packed pages, only the cells that are not 'ok'.

    Outcome, first that applies: unknown_variable, bad_date, bad_hour,
    not_recorded, bad_value, unknown_station, ok. `val` is set for ok cells,
    `fecha` unless the date or hour is bad. The extra column fetched_at is
    kept for arrival order.
    """
    def read(text: Column) -> Column:
        return F.struct(text.alias("raw_val"), C.cell_status(text).alias("status"), C.cell_value(text).alias("val"))

    keep = ["page_id", "fetched_at", "variable"]
    grids = page_grids(pages)
    packed = ["unread"] if "unread" in grids.columns else []
    g = with_times(grids).select(*keep, "header", "columns", "times", F.transform("texts", read).alias("values"), *packed)
    # Stations are looked up once for each column of a page, before its cells are laid out.
    g = g.select(*keep, "header", "times", "values", *packed, F.posexplode("columns").alias("pos", "places"))
    g = g.select(*keep, "times", "values", "places", *[F.get(c, F.col("pos")).alias(c) for c in packed], (F.col("pos") + 2).cast("int").alias("col_no"), F.get("header", F.col("pos") + 2).alias("id_est"))
    known = bounded_station_ids(stations)
    g = g.join(known, g.id_est == known.station_id, "left")
    cell = ["col_no", "id_est", "station_id", "times", "values"]
    if packed:
        whole = F.col("variable").isNull() | F.col("station_id").isNull()
        rows = F.when(whole, F.transform("places", lambda place, row: row)).otherwise(F.col("unread"))
        c = g.select(*keep, *cell, "places", F.explode(rows).alias("row")).withColumn("place", F.get("places", F.col("row")))
    else:
        c = g.select(*keep, *cell, F.posexplode("places").alias("row", "place"))
    c = c.select(*keep, "col_no", "id_est", "station_id", (F.col("row") + 1).cast("int").alias("row_no"),
                 F.get("times", "row").alias("time"), F.get("values", "place").alias("value"))
    c = c.select(*keep, "col_no", "id_est", "station_id", "row_no", "time.raw_fecha", "time.raw_hora", "time.fecha", "time.time_outcome",
                 "value.raw_val", F.coalesce("value.status", F.lit(C.NOT_RECORDED)).alias("status"), F.col("value.val").alias("read_val"))
    outcome = (F.when(F.col("variable").isNull(), F.lit(UNKNOWN_VARIABLE))
               .when(F.col("time_outcome").isNotNull(), F.col("time_outcome"))
               .when(F.col("status") != C.OK, F.col("status"))
               .when(F.col("station_id").isNull(), F.lit(UNKNOWN_STATION))
               .otherwise(F.lit(C.OK)))
    c = c.withColumn("outcome", outcome)
    return c.select(
        "page_id", "row_no", "col_no", "variable", "id_est", "raw_fecha", "raw_hora", "raw_val",
        "fecha", F.when(F.col("outcome") == C.OK, F.col("read_val")).alias("val"), "outcome", "fetched_at")


#: Hours of a series that are packed together, and compared at once in all fetches; few, so that a month that is fetched all the time still fits.
HOURS_AT_ONCE = 720


def packed_pages(pages: DataFrame) -> DataFrame:
    """Parsed pages with `series`, their cells that have a time and a value, packed by station column and block of hours.

    Each has col_no, id_est, block, and for every cell its row in `rows`, its hour within the block in `hours` and its value in `vals`.
    If several columns of a page have the same station, each of their cells is packed alone, so they can be put in the order of rows.
    `unread` has for each station column the rows, counted from 0, of all other cells.
    """
    grids = page_grids(pages)
    names = grids.columns
    hour = lambda time: F.when(time["time_outcome"].isNull(), TP.floor_hours_between(ts(EPOCH), time["fecha"]).cast("int"))
    value = lambda text: F.when(C.cell_status(text) == C.OK, C.cell_value(text))
    read = with_times(grids).select(*names, F.transform("times", hour).alias("_hours"), F.transform("texts", value).alias("_vals"))

    def series_of(header: list, columns: pa.Array, hours: pa.Array, vals: pa.Array) -> tuple:
        places = columns.flatten().to_numpy().reshape(len(columns), len(hours))
        # The place -1 of a missing cell finds the last entry.
        loadable = np.append(vals.is_valid().to_numpy(False), False)[places] & hours.is_valid().to_numpy(False)
        column, row = np.nonzero(loadable)
        block, hour = np.divmod(hours.fill_null(0).to_numpy()[row], HOURS_AT_ONCE)
        repeated = np.array([header.count(code) > 1 for code in header[2:]], bool)
        starts = np.flatnonzero(repeated[column] | (np.diff(column, prepend=-1) != 0) | (np.diff(block, prepend=block[:1]) != 0))
        others = np.nonzero(~loadable)
        unread = np.split(others[1].astype(np.int32), np.searchsorted(others[0], np.arange(1, len(columns))))[:len(columns)]
        return (unread, [header[c + 2] for c in column[starts]], column[starts] + 2, block[starts], np.diff(starts, append=len(row)),
                row + 1, hour, vals.fill_null(0).to_numpy()[places[column, row]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            header, *arrays = (batch.column(c) for c in ("header", "columns", "_hours", "_vals"))
            found = [series_of(h.as_py(), *(a.values for a in page)) for h, *page in zip(header, *arrays)]
            if not found:
                continue
            col_no, block, sizes, *cells = (np.concatenate(part) for part in zip(*(f[2:] for f in found)))
            id_est = pa.array([code for f in found for code in f[1]], pa.string())
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(c, t)) for c, t in zip(cells, (pa.int32(), pa.int16(), pa.float32()))]
            packed = pa.StructArray.from_arrays([pa.array(col_no, pa.int32()), id_est, pa.array(block, pa.int32()), *lists],
                                                ["col_no", "id_est", "block", "rows", "hours", "vals"])
            pages_end = pa.array(np.append(0, np.cumsum([len(f[1]) for f in found])), pa.int32())
            unread = pa.array([f[0] for f in found], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.ListArray.from_arrays(pages_end, packed), unread], [*names, "series", "unread"])

    series = "array<struct<col_no: int, id_est: string, block: int, rows: array<int>, hours: array<smallint>, vals: array<float>>>"
    return read.mapInArrow(pack, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in grids.schema), f"series {series}", "unread array<array<int>>"]))


def page_series(packed: DataFrame, stations: DataFrame) -> DataFrame:
    """The 'ok' cells of packed pages: a row for each page, station column and block of hours."""
    series = packed.where(F.col("variable").isNotNull()).select("page_id", "fetched_at", "variable", F.inline("series"))
    known = bounded_station_ids(stations)
    return series.join(known, series.id_est == known.station_id, "left_semi")


def bounded_station_ids(stations: DataFrame) -> DataFrame:
    """Distinct station codes, broadcast after a size check."""
    from aerolake.sources.tables import bounded_broadcast
    ids = stations.select(F.col("id").alias("station_id")).where("station_id is not null").distinct()
    return bounded_broadcast(ids)


CELL_COLUMNS = ["page_id", "row_no", "col_no", "variable", "id_est", "raw_fecha", "raw_hora",
                "raw_val", "fecha", "val", "outcome"]


# -- reports over every saved page --------------------------------------------

def clean_value_report(cells: DataFrame) -> DataFrame:
    """Every distinct non-null cell text read as number, marker or bad value."""
    raw = cells.where(F.col("raw_val").isNotNull()).select("raw_val").distinct()
    status = C.cell_status(F.col("raw_val"))
    return raw.select("raw_val", F.when(status == C.OK, C.cell_value(F.col("raw_val"))).alias("val"),
                      status.alias("status"))


def hour_shift_report(rows: DataFrame) -> DataFrame:
    """Every distinct (date text, hour text) pair with its hour or reason."""
    d = rows.select("raw_fecha", "raw_hora").distinct()
    day, hour = TP.dmy_dashed_start(F.col("raw_fecha")), TP.source_hour(F.col("raw_hora"))
    why = TP.time_outcome(day, hour)
    return d.select("raw_fecha", "raw_hora", F.when(why.isNull(), TP.shift_hour(day, hour)).alias("fecha"),
                    F.coalesce(why, F.lit(C.OK)).alias("outcome"))


def parse_quarantine(rows: DataFrame) -> DataFrame:
    """Data rows that cannot be placed in time, with the reason and cell count."""
    bad = rows.where(F.col("time_outcome").isNotNull())
    return bad.select("page_id", "row_no", "raw_fecha", "raw_hora", F.col("time_outcome").alias("reason"),
                      F.greatest(F.size("header") - 2, F.lit(0)).cast("int").alias("n_cells"))


def mixed_date_report(rows: DataFrame) -> DataFrame:
    d = rows.where(F.col("raw_fecha").isNotNull()).select("raw_fecha").distinct()
    return d.select("raw_fecha", TP.mixed_date_layout(F.col("raw_fecha")).alias("layout"),
                    TP.mixed_date(F.col("raw_fecha")).alias("fecha_date"))


def _pages(spark, folder):
    from aerolake.sources import tables as TB
    return TB.hourly_pages(spark, folder)


def page_keys_from(spark, folder: str) -> DataFrame:
    return page_keys(_pages(spark, folder))


def page_inventory_from(spark, folder: str) -> DataFrame:
    return page_inventory(_pages(spark, folder))


def page_cells_from(spark, folder: str) -> DataFrame:
    from aerolake.sources import tables as TB
    return page_cells(_pages(spark, folder), TB.stations(spark, folder)).select(*CELL_COLUMNS)


def clean_value_from(spark, folder: str) -> DataFrame:
    from aerolake.sources import tables as TB
    return clean_value_report(page_cells(_pages(spark, folder), TB.stations(spark, folder)))


def hour_shift_from(spark, folder: str) -> DataFrame:
    return hour_shift_report(page_rows(_pages(spark, folder)))


def parse_quarantine_from(spark, folder: str) -> DataFrame:
    return parse_quarantine(page_rows(_pages(spark, folder)))


def parse_mixed_date_from(spark, folder: str) -> DataFrame:
    return mixed_date_report(page_rows(_pages(spark, folder)))
