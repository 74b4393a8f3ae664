"""Reports without a SQL statement, checked against brute force in pandas
or against their stated laws."""

from datetime import date, datetime

import pandas as pd
from pyspark.sql import functions as F

from aerolake.operators import forecasts, schema
from aerolake.plans import load as L
from aerolake.sources import pages as PG
from aerolake.sources import tables as TB
from aerolake.sources import yearly as Y


def test_refetch_revisions_brute_force(spark, odd):
    cells = PG.page_cells(TB.hourly_pages(spark, odd), TB.stations(spark, odd))
    got = L.refetch_revisions(cells).toPandas()
    c = cells.where("variable is not null and fecha is not null").select(
        "variable", "fecha", "id_est", "page_id", "fetched_at", "outcome", "val").toPandas()
    c["id_est"] = c["id_est"].fillna("\0")
    c = c[c.groupby(["variable", "fecha", "id_est"]).page_id.transform("nunique") >= 2]
    exp = {}
    for key, g in c.groupby(["variable", "fecha", "id_est"]):
        pages = g.sort_values(["fetched_at", "page_id"])
        if pages.page_id.nunique() < 2:
            continue
        ok = pages[pages.outcome == "ok"]
        first = ok.iloc[0] if len(ok) else None
        if first is None:
            before = pages[pages.outcome == "not_recorded"].page_id.nunique()
        else:
            earlier = pages[(pages.fetched_at < first.fetched_at) |
                            ((pages.fetched_at == first.fetched_at) & (pages.page_id < first.page_id))]
            before = earlier[earlier.outcome == "not_recorded"].page_id.nunique()
        exp[key] = (pages.page_id.nunique(), None if first is None else first.fetched_at, before,
                    ok.val.nunique())
    assert len(got) == len(exp)
    for r in got.itertuples():
        e = exp[(r.variable, r.fecha, r.id_est if r.id_est is not None else "\0")]
        assert (r.n_fetches, r.n_not_recorded_before, r.n_values) == (e[0], e[2], e[3])
        assert (pd.isna(r.first_value_at) and e[1] is None) or r.first_value_at == e[1]


def test_date_order_and_yearly_load(spark, odd):
    lines = TB.yearly_lines(spark, odd)
    orders = {r.file_path: (r.date_order, r.deciding_line) for r in Y.date_order(lines).collect()}
    pdf = lines.toPandas()
    for fp, g in pdf.groupby("file_path"):
        verdict = ("M/D", None)
        for r in g.sort_values("line_no").itertuples():
            if r.line_no <= 11:
                continue
            parts = r.line.split(",")[0].split(" ")[0].split("/")
            if len(parts) < 2 or not (parts[0].isdigit() and parts[1].isdigit()):
                continue
            if int(parts[0]) > 12:
                verdict = ("D/M", r.line_no)
                break
            if int(parts[1]) > 12:
                verdict = ("M/D", r.line_no)
                break
        assert orders[fp] == verdict, fp
    cells = Y.line_cells(lines, TB.stations(spark, odd))
    assert cells.count() == lines.where("line_no > 11").count()
    counts = {r.outcome: r["count"] for r in cells.groupBy("outcome").count().collect()}
    assert counts.get("ok", 0) > 0


def test_hour_shift_and_quarantine_laws(spark, odd):
    pages = TB.hourly_pages(spark, odd)
    rows = PG.page_rows(pages)
    q = PG.parse_quarantine(rows)
    n_rows = PG.page_inventory(pages).agg(F.sum("n_rows")).first()[0]
    parsed = rows.where("time_outcome is null").count()
    assert q.count() + parsed == n_rows
    hs = PG.hour_shift_report(rows)
    assert hs.where("outcome = 'ok' and fecha is null").count() == 0
    assert hs.where("outcome <> 'ok' and fecha is not null").count() == 0
    assert hs.where("hour(fecha) = 23 and raw_hora = '24' and to_date(fecha) <> to_date(raw_fecha, 'dd-MM-yyyy')").count() == 0


def test_schema_reports(spark, sf01, scratch):
    tabs = schema.read_all(spark, sf01)
    prof = schema.column_profile_approx(spark, tabs).toPandas().set_index(["table_name", "column_name"])
    exact = schema.schema_dictionary(spark, tabs).toPandas().set_index(["table_name", "column_name"])
    assert len(prof) == len(exact)
    rel = []
    for k, r in exact.iterrows():
        a = prof.loc[k, "approx_distinct"]
        assert prof.loc[k, "n_null"] == r.n_null and prof.loc[k, "n_rows"] == r.n_rows
        if r.n_distinct <= 100:
            assert a == r.n_distinct, k
        else:
            rel.append(abs(a - r.n_distinct) / r.n_distinct)
    assert all(x <= 0.15 for x in rel) and sum(x <= 0.05 for x in rel) >= 0.95 * len(rel)
    conf = schema.schema_conformance(spark, tabs).toPandas()
    fc = conf[conf.table_name == "forecasts"]
    assert (fc.status == "missing").sum() == 72 and (fc.status == "ok").sum() == 30
    cols = forecasts.forecast_columns(tabs["forecasts"]).toPandas()
    assert len(cols) == 72 and cols.column_name.iloc[0] == "min_hour_p01" and not cols.present.any()


def test_schema_evolution_is_idempotent(spark, sf01, scratch):
    first = forecasts.forecast_schema_evolution_from(spark, sf01, root=scratch).toPandas()
    again = forecasts.forecast_schema_evolution_from(spark, sf01, root=scratch).toPandas()
    assert len(first) == 102 and first.equals(again)
    assert (first.ordinal.iloc[30:] == range(31, 103)).all() and (first.non_null.iloc[30:] == 0).all()
    assert list(first.column_name.iloc[:30]) == TB.forecasts(spark, sf01).columns
