"""The variable registry: source parameter ↔ store variable, kind and label.

The store keeps one long table; `variable` carries the per-variable table
name of the original layout (`cont_*` pollutants, `met_*` weather).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source parameter -> store variable, in registry order: ten pollutants, then
# five weather variables.
PARAMETER_TO_VARIABLE = [
    ("pmco", "cont_pmco"),
    ("pm2", "cont_pmdoscinco"),
    ("nox", "cont_nox"),
    ("co2", "cont_codos"),
    ("co", "cont_co"),
    ("no2", "cont_nodos"),
    ("no", "cont_no"),
    ("o3", "cont_otres"),
    ("so2", "cont_sodos"),
    ("pm10", "cont_pmdiez"),
    ("tmp", "met_tmp"),
    ("rh", "met_rh"),
    ("wsp", "met_wsp"),
    ("wdr", "met_wdr"),
    ("pba", "met_pba"),
]

# Display labels by short variable name; pmco, codos and nodos have none.
# The 'sodos' label is kept as the dashboard has always shown it.
LABELS = {
    "co": "Carbon monoxide (CO)",
    "no": "Nitric oxide (NO)",
    "nox": "Nitrogen oxides (NOₓ: NO + NO₂)",
    "pmdiez": "Particulate matter ≤ 10 µm (PM₁₀)",
    "pmdoscinco": "Particulate matter ≤ 2.5 µm (PM₂.₅)",
    "sodos": "Carbon dioxide (CO₂)",
    "otres": "Ozone (O₃)",
    "pba": "Atmospheric pressure (PBA)",
    "rh": "Relative humidity (RH)",
    "tmp": "Temperature (TMP)",
    "wdr": "Wind direction (WDR)",
    "wsp": "Wind speed (WSP)",
}

VARIABLES = [v for _, v in PARAMETER_TO_VARIABLE]

# Dashboard panels: series tabs and the availability tab.
POLLUTANT_PANELS = ["cont_otres", "cont_co", "cont_no", "cont_nox", "cont_pmdiez",
                    "cont_pmdoscinco", "cont_sodos"]
METEOROLOGY_PANELS = ["met_tmp", "met_rh", "met_wsp", "met_wdr", "met_pba"]
AVAILABILITY_PANELS = POLLUTANT_PANELS + METEOROLOGY_PANELS

REGISTRY_SCHEMA = T.StructType([
    T.StructField("parameter", T.StringType(), False),
    T.StructField("variable", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("short", T.StringType(), False),
    T.StructField("label", T.StringType(), True),
])


def short_name(variable: str) -> str:
    return variable.split("_", 1)[1]


def kind_of(variable: str) -> str:
    return variable.split("_", 1)[0]


def registry_rows() -> list[tuple]:
    return [(p, v, kind_of(v), short_name(v), LABELS.get(short_name(v)))
            for p, v in PARAMETER_TO_VARIABLE]


def registry_frame(spark: SparkSession) -> DataFrame:
    """The 15-row registry as a DataFrame (a fixed, tiny dimension)."""
    return spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def variable_of_parameter(parameter: Column) -> Column:
    """Store variable of a source parameter, case ignored; null if unknown."""
    return F.try_element_at(_literal_map(PARAMETER_TO_VARIABLE), F.lower(parameter))


def short_of(variable: Column) -> Column:
    """Variable without its 'cont_' or 'met_' prefix."""
    return F.regexp_replace(variable, r"^(cont|met)_", "")


def label_of(variable: Column) -> Column:
    """Registry label, falling back to the short name."""
    labels = [(v, LABELS[short_name(v)]) for v in VARIABLES if short_name(v) in LABELS]
    return F.coalesce(F.try_element_at(_literal_map(labels), variable), short_of(variable))


def label_sql(column: str) -> str:
    """SQL CASE expression of the label (for independent SQL checks)."""
    whens = " ".join(f"WHEN '{v}' THEN '{LABELS[short_name(v)]}'" for v in VARIABLES if short_name(v) in LABELS)
    return f"CASE {column} {whens} ELSE regexp_replace({column}, '^(cont|met)_', '') END"
