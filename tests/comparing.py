"""Compares results of Spark and DuckDB, whatever their row order and number types."""

import datetime

TABLES = ["stations", "forecast_types", "measurements", "hourly_pages", "yearly_lines", "forecasts"]


def duck(folder):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canon(df):
    """Order-free, type-tolerant canonical rows of a pandas frame."""
    import math

    import pandas as pd

    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT:
            return None
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, float):
            if math.isnan(v):
                return None
            return int(v) if v.is_integer() else round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(cell(x) for x in v)
        if isinstance(v, dict):
            return tuple((k, cell(x)) for k, x in sorted(v.items()))
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime().replace(tzinfo=None)
        if hasattr(v, "isoformat") and hasattr(v, "hour"):
            return v.replace(tzinfo=None)
        if isinstance(v, datetime.date):
            return datetime.datetime(v.year, v.month, v.day)
        return v

    rows = [tuple(cell(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
