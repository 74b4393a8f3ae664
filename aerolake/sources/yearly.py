"""Yearly CSV files of the landing zone, given as text lines.

Lines 1..11 are a preamble (line 11 is a header); data lines are
`date hh:00,station,PARAMETER,value,unit`. Whether dates are day-first or
month-first is not written anywhere: the first line whose first or second
date part exceeds 12 decides, else month-first. All of it is expressions
and one aggregation per file; no file is read by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import cells as C
from aerolake.functions import registry as R
from aerolake.functions import timeparse as TP
from aerolake.functions.routing import ROUTE_ORDER, base_name, route_by_name
from aerolake.plans.load import DUPLICATE, INSERTED, LoadResult, load_cells
from aerolake.session import run_folder
from aerolake.sources import tables as TB
from aerolake.sources.pages import UNKNOWN_STATION, UNKNOWN_VARIABLE
from aerolake.sources.store import VersionedTable, observation_store
from aerolake.sources.tables import bounded_broadcast

PREAMBLE_LINES = 11
#: Position and order of lines.
LINE = ["file_path", "line_no"]
DAY_FIRST = "D/M"
MONTH_FIRST = "M/D"
KINDS = {"cont": "contaminantes_{year}.csv", "met": "meteorología_{year}.csv"}


def _date_parts(line: Column):
    field0 = F.substring_index(line, ",", 1)
    date = F.substring_index(field0, " ", 1)
    parts = F.split(date, "/", -1)
    return field0, parts


def route_variable(lines: DataFrame) -> DataFrame:
    files = lines.select("file_path").distinct()
    name = base_name(F.col("file_path"))
    return files.select("file_path", name.alias("name"), route_by_name(name).alias("variable"))


def date_order(lines: DataFrame) -> DataFrame:
    """Per file: 'D/M' or 'M/D' and the line that proved it (null if none)."""
    _, parts = _date_parts(F.col("line"))
    p0, p1 = F.get(parts, 0), F.get(parts, 1)
    ints = p0.rlike("^[0-9]+$") & p1.rlike("^[0-9]+$")
    a, b = p0.try_cast("int"), p1.try_cast("int")
    verdict = F.when(ints & (a > 12), F.lit(DAY_FIRST)).when(ints & (b > 12), F.lit(MONTH_FIRST))
    data = F.col("line_no") > PREAMBLE_LINES
    first = F.min(F.when(data & verdict.isNotNull(), F.struct(F.col("line_no").alias("n"), verdict.alias("v"))))
    g = lines.groupBy("file_path").agg(first.alias("d"))
    return g.select("file_path", F.coalesce(F.col("d.v"), F.lit(MONTH_FIRST)).alias("date_order"),
                    F.col("d.n").cast("int").alias("deciding_line"))


def yearly_file_list(lines: DataFrame, from_year: int = 2000, to_year: int = 2026) -> DataFrame:
    spark = lines.sparkSession
    expected = spark.createDataFrame(
        [(k, y, pattern.format(year=y)) for k, pattern in KINDS.items() for y in range(from_year, to_year + 1)],
        "kind string, year int, expected_name string")
    held = lines.groupBy(base_name(F.col("file_path")).alias("expected_name")).agg(
        F.count_distinct("file_path").alias("n_files"), F.count(F.lit(1)).alias("n_lines"))
    j = expected.join(held, "expected_name", "left")
    return j.select("kind", "year", "expected_name", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")).orderBy("kind", "year")


def line_cells(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Data lines as cells with outcome (before the insert decision)."""
    # One row per file: broadcast after a size check, so the lines of a very
    # large file never meet in one task of a shuffle join.
    orders = bounded_broadcast(date_order(lines).select("file_path", "date_order"))
    data = lines.where(F.col("line_no") > PREAMBLE_LINES).join(orders, "file_path", "left")
    fields = F.split(F.col("line"), ",", -1)
    field0, parts = _date_parts(F.col("line"))
    p0, p1, p2 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ints = p0.rlike("^[0-9]+$") & p1.rlike("^[0-9]+$") & p2.rlike("^[0-9]+$") & (F.size(parts) == 3)
    dm = F.col("date_order") == F.lit(DAY_FIRST)
    day = F.when(dm, p0).otherwise(p1).try_cast("int")
    month = F.when(dm, p1).otherwise(p0).try_cast("int")
    day_start = F.when(ints & (F.size(fields) >= 4), TP.date_start(p2.try_cast("int"), month, day))
    time_txt = F.when(F.locate(" ", field0) > 0, F.substring_index(F.substring_index(field0, " ", -1), ":", 1))
    hour = TP.source_hour(C.clean_text(time_txt))
    c = data.select(
        "file_path", "line_no",
        R.variable_of_parameter(C.clean_text(F.try_element_at(fields, F.lit(3)))).alias("variable"),
        C.clean_text(F.try_element_at(fields, F.lit(2))).alias("id_est"),
        C.clean_text(F.try_element_at(fields, F.lit(4))).alias("raw_val"),
        day_start.alias("day_start"), hour.alias("hour"))
    ids = bounded_broadcast(stations.select(F.col("id").alias("sid")).where("sid is not null").distinct())
    c = c.join(ids, c.id_est == ids.sid, "left")
    status = C.cell_status(F.col("raw_val"))
    outcome = (F.when(F.col("variable").isNull(), F.lit(UNKNOWN_VARIABLE))
               .when(F.col("day_start").isNull(), F.lit(TP.BAD_DATE))
               .when(F.col("hour").isNull(), F.lit(TP.BAD_HOUR))
               .when(status != C.OK, status)
               .when(F.col("sid").isNull(), F.lit(UNKNOWN_STATION))
               .otherwise(F.lit(C.OK)))
    fecha = TP.shift_hour(F.col("day_start"), F.col("hour"))
    return c.select("file_path", "line_no", "variable", "id_est", fecha.alias("fecha"), "raw_val",
                    C.cell_value(F.col("raw_val")).alias("val"), outcome.alias("outcome"))


def load_lines(spark: SparkSession, lines: DataFrame, stations: DataFrame, store: VersionedTable, root: str,
               resume: bool = False, quarantine: str | None = None) -> LoadResult:
    """Insert-if-absent of yearly lines, first line by (file_path, line_no)
    winning; rejected lines go to a quarantine table with their reason."""
    return load_cells(spark, line_cells(lines, stations), store, root, quarantine, resume, position=LINE, order=LINE)


def yearly_file_load(spark: SparkSession, lines: DataFrame, stations: DataFrame, store: VersionedTable,
                     root: str) -> DataFrame:
    """Load the lines; returns each with its outcome, and its value if it is in the store now."""
    out = load_lines(spark, lines, stations, store, root).outcomes()
    val = F.when(F.col("outcome").isin(INSERTED, DUPLICATE), F.col("val")).alias("val")
    return out.select("file_path", "line_no", "variable", "id_est", "fecha", val, "outcome")


def route_variable_from(spark: SparkSession, folder: str) -> DataFrame:
    return route_variable(TB.yearly_lines(spark, folder))


def date_order_sniff_from(spark: SparkSession, folder: str) -> DataFrame:
    return date_order(TB.yearly_lines(spark, folder))


def yearly_file_list_from(spark: SparkSession, folder: str, from_year: int = 2000, to_year: int = 2026) -> DataFrame:
    return yearly_file_list(TB.yearly_lines(spark, folder), from_year, to_year)


def yearly_file_load_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """With `root` the store below it is kept, and later loads add to it."""
    root = root or run_folder(spark, "yearly_file_load")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return yearly_file_load(spark, TB.yearly_lines(spark, folder), TB.stations(spark, folder), store, f"{root}/loads/yearly-files")


ROUTE_VARIABLE_SQL = (
    "SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name, CASE "
    + " ".join(f"WHEN upper(regexp_extract(file_path, '([^/]*)$', 1)) LIKE '%{t}%' THEN '{v}'"
               for t, v in ROUTE_ORDER)
    + " ELSE '' END AS variable FROM yearly_lines")
