"""Page parsing against an independent Python parser, on pages built here
(all page contents are made up for the test) and on the saved pages."""

import hashlib
import html.parser
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from aerolake.sources import pages as PG
from aerolake.sources import tables as TB


class _Tables(html.parser.HTMLParser):
    """Rows of the first table, each a list of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.done, self.rows, self.cell = 0, False, [], None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self.cell = []
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth, self.done = 0, True
        elif tag in ("td", "th"):
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)


def decode(body: bytes) -> str:
    try:
        return body.decode("cp1252")
    except UnicodeDecodeError:
        return body.decode("latin-1")


def brute_cells(page_id, body, station_ids):
    p = _Tables()
    p.feed(decode(body))
    rows = [["".join(c).strip() or None for c in r] for r in p.rows]
    if len(rows) < 2:
        return []
    header = rows[1]
    out = []
    for n, r in enumerate(rows[2:], start=1):
        d, h = (r[0] if r else None), (r[1] if len(r) > 1 else None)
        day = None
        if d and re.fullmatch(r"\d{2}-\d{2}-\d{4}", d):
            try:
                day = datetime(int(d[6:]), int(d[3:5]), int(d[:2]))
            except ValueError:
                day = None
        hour = int(h.split(".")[0]) if h and re.fullmatch(r"\d+(\.0+)?", h) else None
        hour = hour if hour is not None and 1 <= hour <= 24 else None
        fecha = day + timedelta(hours=hour - 1) if day is not None and hour is not None else None
        for j in range(2, len(header)):
            raw = r[j] if j < len(r) else None
            if day is None:
                o = "bad_date"
            elif hour is None:
                o = "bad_hour"
            elif raw is None or raw.lower() == "nr":
                o = "not_recorded"
            elif not re.match(r"-?\d*\.?\d*", raw).group(0) or not re.search(r"\d", re.match(r"-?[0-9]*\.?[0-9]*", raw).group(0)):
                o = "bad_value"
            elif header[j] not in station_ids:
                o = "unknown_station"
            else:
                o = "ok"
            out.append((page_id, n, j, header[j], d, h, raw, fecha, o))
    return out


def _page(rows, stations, enc="cp1252"):
    head = "<tr><th>Fecha</th><th>Hora</th>" + "".join(f"<th>{s}</th>" for s in stations) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>\n" for r in rows)
    text = (f"<html><body><h2>Concentración</h2><table border=1><tr><td colspan=9>Título — mes</td></tr>"
            f"{head}\n{body}</table><table><tr><td>x</td></tr></table></body></html>")
    return text.encode(enc)


def made_up_pages():
    return [
        (1, "https://h.example/q.php?qtipo=HORARIOS&parametro=o3&anio=2024&qmes=2",
         _page([["01-02-2024", "1", "12", "nr", " 7"], ["01-02-2024", "24", "µ12", "1,234", ""],
                ["31-02-2024", "3", "1", "2", "3"], ["02-02-2024", "0", "1", "2", "3"],
                ["02-02-2024", "25", "1", "2", "3"], ["02-02-2024", "1.0", "5.", "..5", "-3.5"],
                ["02-02-2024", "2", "1"]], ["AAA", "BBB", "ZZZ"])),
        (2, "https://h.example/q.php?qtipo=HORARIOS&parametro=PM10&anio=2024&qmes=2",
         _page([["03-02-2024", "5", "μ12", "NR"]], ["BBB", "AAA"], enc="utf-8")),
        (3, "https://h.example/q.php?qtipo=HORARIOS&parametro=xx&anio=24&qmes=13",
         _page([["03-02-2024", "5", "1"]], ["AAA"])),
        (4, "https://h.example/q.php?qtipo=HORARIOS&parametro=o3&anio=2024&qmes=2",
         b"<html><body><p>Sin datos</p></body></html>"),
    ]


def test_made_up_pages_match_python_parser(spark):
    rows = [(i, u, datetime(2024, 3, 1, i), b) for i, u, b in made_up_pages()]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, body binary")
    stations = spark.createDataFrame([("AAA",), ("BBB",)], "id string")
    got = PG.page_cells(pages, stations).collect()
    got = sorted((r.page_id, r.row_no, r.col_no, r.id_est, r.raw_fecha, r.raw_hora, r.raw_val, r.fecha,
                  r.outcome if r.variable is not None else "ok") for r in got
                 if r.page_id != 3) + sorted((r.page_id, r.outcome) for r in got if r.page_id == 3)
    exp = []
    for i, _, b in made_up_pages():
        if i != 3:
            exp += brute_cells(i, b, {"AAA", "BBB"})
    exp = sorted(exp) + sorted((3, "unknown_variable") for _ in brute_cells(3, made_up_pages()[2][2], {"AAA"}))
    assert got == exp
    keys = {r.page_id: r for r in PG.page_keys(pages).collect()}
    assert (keys[2].variable, keys[2].year, keys[2].month, keys[2].valid) == ("cont_pmdiez", 2024, 2, True)
    assert (keys[3].variable, keys[3].year, keys[3].month, keys[3].valid) == (None, None, None, False)
    inv = {r.page_id: r for r in PG.page_inventory(pages).collect()}
    assert (inv[1].has_table, inv[1].n_stations, inv[1].n_rows) == (True, 3, 7)
    assert (inv[4].has_table, inv[4].n_stations, inv[4].n_rows) == (False, 0, 0)


def test_saved_pages_match_python_parser(spark, sf01):
    pages = TB.hourly_pages(spark, sf01)
    ids = {r.id for r in TB.stations(spark, sf01).select("id").collect()}
    got = PG.page_cells(pages, TB.stations(spark, sf01)).where(F.col("variable").isNotNull()).toPandas()
    got_set = sorted((int(r.page_id), int(r.row_no), int(r.col_no), r.id_est, r.raw_val, r.outcome)
                     for r in got.itertuples())
    exp = []
    for r in pages.select("page_id", "body").collect():
        exp += [(e[0], e[1], e[2], e[3], e[6], e[8]) for e in brute_cells(r.page_id, bytes(r.body), ids)]
    assert got_set == sorted(exp)
    assert len(exp) > 1000


def test_pages_of_one_row_group_are_dealt_to_every_task(spark, tmp_path):
    # One row group in a file of several splits; the bodies are made up for the test.
    rows = [(i, f"https://h.example/q.php?parametro=o3&qmes={i % 2 + 1}", datetime(2024, 3, 1), hashlib.sha256(b"%d" % i).digest()) for i in range(400)]
    schema = "page_id bigint, url string, fetched_at timestamp_ntz, body binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "pages"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        held = PG.spread(spark.read.parquet(str(tmp_path / "pages"))).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(held) >= 4 and sum(r["count"] for r in held) == 400
    assert max(r["count"] for r in held) < 200


def test_plain_and_unusual_tags_read_alike(spark):
    rows = [["t"], ["Fecha", "Hora", "A", "B"]] + [["01-02-2020", str(h), f"{h}.5", "nr" if h % 2 else " "] for h in range(1, 25)]
    plain = "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>\n" for r in rows) + "</table>"
    unusual = [plain.replace("<td>", "<TD class=x>"), plain.replace("<td>24</td>", "<th>24</th>"), plain.replace("<tr>", "<tr >"), plain.replace("</tr>", "</TR >"),
               plain.replace("<td>24</td>", "<td >24</td>"), plain.replace("<td>3.5</td><td>nr</td>", "<td>3.5</td><td>nr</td><td>more</td>"), plain.replace("</tr>\n", "</tr><tdx>\n")]
    saved = [(n, "http://h.example/?parametro=o3&anio=2020&qmes=2", datetime(2020, 3, 1), body.encode()) for n, body in enumerate([plain, *unusual])]
    grids = PG.page_grids(spark.createDataFrame(saved, "page_id long, url string, fetched_at timestamp_ntz, body binary")).drop("page_id").collect()
    assert len(grids) == len(saved) and all(g == grids[0] for g in grids)
    assert grids[0].header == ["Fecha", "Hora", "A", "B"] and len(grids[0].row_fechas) == 24
