"""Column expressions against golden tables (cell texts invented for the test)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from aerolake.functions import cells as C
from aerolake.functions import registry as R
from aerolake.functions import routing as RT
from aerolake.functions import timeparse as TP


def test_clean_value_golden(spark):
    golden = [
        ("12", 12.0, "ok"), ("-3.5", -3.5, "ok"), ("12 u", 12.0, "ok"), ("5.", 5.0, "ok"),
        ("1,234", 1.0, "ok"), ("1e-05", 0.00001, "ok"), ("16.5", 16.5, "ok"), (".5", 0.5, "ok"),
        ("nr", None, "not_recorded"), ("NR", None, "not_recorded"), ("Nr", None, "not_recorded"),
        ("<5", None, "bad_value"), ("-", None, "bad_value"), ("..5", None, "bad_value"),
        ("abc", None, "bad_value"), ("NaN", None, "bad_value"), ("inf", None, "bad_value"),
        ("µ12", None, "bad_value"), ("μ12", None, "bad_value"), ("1d", 1.0, "ok"),
        ("٣", None, "bad_value"),
    ]
    df = spark.createDataFrame([(g[0],) for g in golden], "raw string")
    got = {r.raw: (r.v, r.s) for r in df.select("raw", C.cell_value(F.col("raw")).alias("v"),
                                                   C.cell_status(F.col("raw")).alias("s")).collect()}
    for raw, val, status in golden:
        v, s = got[raw]
        assert s == status, raw
        assert (v is None and val is None) or abs(v - val) < 1e-9 * max(1, abs(val)), raw


def test_clean_text_trims_and_nulls(spark):
    df = spark.createDataFrame([(" 7",), ("",), ("  ",), (None,), ("a b",)], "raw string")
    got = [r[0] for r in df.select(C.clean_text(F.col("raw"))).collect()]
    assert got == ["7", None, None, None, "a b"]


def test_hour_shift(spark):
    cases = [
        ("01-06-2026", "1", datetime(2026, 6, 1, 0), None),
        ("01-06-2026", "24", datetime(2026, 6, 1, 23), None),
        ("01-06-2026", "7.0", datetime(2026, 6, 1, 6), None),
        ("01-06-2026", "0", None, "bad_hour"),
        ("01-06-2026", "25", None, "bad_hour"),
        ("01-06-2026", "x", None, "bad_hour"),
        ("01-06-2026", None, None, "bad_hour"),
        ("31-02-2024", "3", None, "bad_date"),
        ("32-08-2002", "3", None, "bad_date"),
        ("1-6-2026", "3", None, "bad_date"),
        (None, "3", None, "bad_date"),
        ("29-02-2024", "1", datetime(2024, 2, 29, 0), None),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "d string, h string")
    day, hour = TP.dmy_dashed_start(F.col("d")), TP.source_hour(F.col("h"))
    out = df.select("d", "h", TP.shift_hour(day, hour).alias("f"), TP.time_outcome(day, hour).alias("o")).collect()
    for (d, h, f, o), r in zip(cases, out):
        assert (r.o, r.f if r.o is None else None) == (o, f), (d, h)


def test_mixed_date(spark):
    cases = [("2024-02-29", "ymd", date(2024, 2, 29)), ("29-02-2024", "dmy", date(2024, 2, 29)),
             ("31-02-2024", "dmy", None), ("2024-13-01", "ymd", None), ("01-01-1900", "dmy", None),
             ("1-1-2001", "dmy", date(2001, 1, 1)), ("a-b-c", "dmy", None), ("2024-01", "ymd", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "d string")
    out = df.select(TP.mixed_date_layout(F.col("d")), TP.mixed_date(F.col("d"))).collect()
    assert [(r[0], r[1]) for r in out] == [(c[1], c[2]) for c in cases]


def test_route_by_name(spark):
    cases = {"pmco": "cont_pmco", "pm2": "cont_pmdoscinco", "nox": "cont_nox", "co2": "cont_codos",
             "co": "cont_co", "no2": "cont_nodos", "no": "cont_no", "o3": "cont_otres", "so2": "cont_sodos",
             "pm10": "cont_pmdiez", "tmp": "met_tmp", "rh": "met_rh", "wsp": "met_wsp", "wdr": "met_wdr",
             "pba": "met_pba", "contaminantes_2010.csv": "cont_co", "xyz": "", "meteorología_2001.csv": ""}
    df = spark.createDataFrame([(k,) for k in cases], "n string")
    got = {r.n: r.v for r in df.select("n", RT.route_by_name(F.col("n")).alias("v")).collect()}
    assert got == cases


def test_registry_and_labels(spark):
    reg = R.registry_rows()
    assert len(reg) == 15 and len({r[1] for r in reg}) == 15
    assert sum(1 for r in reg if r[2] == "cont") == 10
    df = spark.createDataFrame([(v,) for v in R.VARIABLES] + [("cont_xyz",)], "v string")
    got = {r.v: r.l for r in df.select("v", R.label_of(F.col("v")).alias("l")).collect()}
    assert got["cont_pmco"] == "pmco" and got["cont_otres"] == "Ozone (O₃)" and got["cont_xyz"] == "xyz"
    p = spark.createDataFrame([("O3",), ("Pm10",), ("zz",), (None,)], "p string")
    assert [r[0] for r in p.select(R.variable_of_parameter(F.col("p"))).collect()] == \
        ["cont_otres", "cont_pmdiez", None, None]


def test_labels_and_padding(spark):
    df = spark.createDataFrame([(1,), (24,), (36,), (288,), (4320,), (123,)], "h int")
    assert [r[0] for r in df.select(TP.hours_label(F.col("h"))).collect()] == ["1h", "1d", "36h", "12d", "180d", "123h"]
    assert [r[0] for r in df.select(TP.zero_pad(F.col("h"))).collect()] == ["01", "24", "36", "288", "4320", "123"]


def test_floor_hours_between(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 6, 1, 10), datetime(2026, 6, 1, 12, 30)),
         (datetime(2026, 6, 1, 10), datetime(2026, 6, 1, 9, 59, 59, 500000)),
         (datetime(2026, 6, 1, 10), datetime(2026, 6, 1, 10)),
         (datetime(2026, 3, 29, 1), datetime(2026, 3, 29, 4))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(TP.floor_hours_between(F.col("a"), F.col("b"))).collect()]
    assert got == [2, -1, 0, 3]
    months = [r[0] for r in df.select(TP.month_start(F.col("b"))).collect()]
    assert months[0] == datetime(2026, 6, 1) and months[3] == datetime(2026, 3, 1)
