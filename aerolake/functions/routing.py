"""Routing of source names (file names, parameters) to store variables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered substring tests on the upper-cased name; the first that holds wins.
# Order matters: PM2 before PM10, CO2 and PMCO before CO, NO2 before NO.
ROUTE_ORDER = [
    ("PM2", "cont_pmdoscinco"),
    ("PM10", "cont_pmdiez"),
    ("NOX", "cont_nox"),
    ("CO2", "cont_codos"),
    ("PMCO", "cont_pmco"),
    ("CO", "cont_co"),
    ("NO2", "cont_nodos"),
    ("NO", "cont_no"),
    ("O3", "cont_otres"),
    ("SO2", "cont_sodos"),
    ("TMP", "met_tmp"),
    ("RH", "met_rh"),
    ("WSP", "met_wsp"),
    ("WDR", "met_wdr"),
    ("PBA", "met_pba"),
]


def base_name(path: Column) -> Column:
    """Part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def route_by_name(name: Column) -> Column:
    """Store variable of a name by the ordered substring rule; '' when none."""
    up = F.upper(name)
    expr = F.lit("")
    for token, variable in reversed(ROUTE_ORDER):
        expr = F.when(up.contains(token), F.lit(variable)).otherwise(expr)
    return expr
