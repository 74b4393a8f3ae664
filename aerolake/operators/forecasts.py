"""Forecast tables: type references, horizon reshaping, per-horizon columns.

Forecast rows carry horizons 1..24 in wide columns `hour_p01..hour_p24`
(ozone only). The 72 per-horizon statistic columns `min_/max_/avg_hour_pNN`
are added by schema evolution and filled from the forecasts of the same
issue hour and station across forecast types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import run_folder
from aerolake.sources import tables as TB
from aerolake.sources.store import plain_table
from aerolake.sources.tables import bounded_broadcast

HORIZONS = list(range(1, 25))
STATS = ["min", "max", "avg"]
OZONE = "forecast_otres"


def horizon_column(h: int) -> str:
    return f"hour_p{h:02d}"


def stat_columns() -> list[tuple[int, str, str, int]]:
    """(ordinal, column_name, stat, horizon) of the 72 generated columns."""
    out = []
    for stat in STATS:
        for h in HORIZONS:
            out.append((len(out) + 1, f"{stat}_hour_p{h:02d}", stat, h))
    return out


def forecast_columns(fc: DataFrame) -> DataFrame:
    present = set(fc.columns)
    rows = [(o, n, s, h, n in present) for o, n, s, h in stat_columns()]
    return fc.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, stat string, horizon int, present boolean")


def type_ids(types: DataFrame) -> DataFrame:
    return bounded_broadcast(types.select(F.col("id").cast("double").alias("_tid")).where("_tid is not null")
                             .distinct())


def orphan_flag(fc: DataFrame, types: DataFrame) -> DataFrame:
    """Adds `_orphan`: a non-null type id equal to no forecast type, as numbers."""
    t = type_ids(types)
    j = fc.join(t, fc.id_tipo_pronostico.cast("double") == t._tid, "left")
    return j.withColumn("_orphan", F.col("id_tipo_pronostico").isNotNull() & F.col("_tid").isNull()).drop("_tid")


def forecast_type_orphans(fc: DataFrame, types: DataFrame) -> DataFrame:
    o = orphan_flag(fc, types).where("_orphan")
    return (o.groupBy("variable", "id_tipo_pronostico").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "variable", "id_tipo_pronostico"))


def forecast_orphan_delete(fc: DataFrame, types: DataFrame) -> DataFrame:
    return orphan_flag(fc, types).where(~F.col("_orphan")).select(*fc.columns)


def horizon_long(fc: DataFrame) -> DataFrame:
    """One row per ozone forecast and horizon, null values kept."""
    oz = fc.where(F.col("variable") == F.lit(OZONE))
    pairs = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(horizon_column(h)).alias("val"))
                      for h in HORIZONS])
    x = oz.select("id", "variable", "fecha", "id_est", "id_tipo_pronostico", F.inline(pairs))
    return x.select("id", "variable", "fecha", "id_est", "id_tipo_pronostico", "horizon",
                    F.timestamp_add("HOUR", F.col("horizon"), F.col("fecha")).alias("target_fecha"), "val")


def horizon_stats(fc: DataFrame) -> DataFrame:
    """n, min, max, mean per horizon; all 24 horizons present."""
    spark = fc.sparkSession
    s = horizon_long(fc).groupBy("horizon").agg(
        F.count("val").alias("n"), F.min("val").alias("min_val"), F.max("val").alias("max_val"),
        F.avg(F.col("val").cast("double")).alias("avg_val"))
    axis = spark.range(1, 25).select(F.col("id").cast("int").alias("horizon"))
    j = axis.join(s, "horizon", "left")
    return j.select("horizon", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.col("min_val").cast("float"), F.col("max_val").cast("float"), "avg_val").orderBy("horizon")


def evolve_schema(fc: DataFrame) -> DataFrame:
    """Existing columns unchanged, then the missing generated columns as null floats."""
    missing = [n for _, n, _, _ in stat_columns() if n not in fc.columns]
    return fc.select("*", *[F.lit(None).cast("float").alias(n) for n in missing])


def column_report(df: DataFrame) -> DataFrame:
    """ordinal, column_name, data_type, non_null of every column (one scan)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "ordinal int, column_name string, data_type string")
    stack = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("o"), F.col(f"c{i}").alias("non_null"))
                               for i in range(len(df.columns))]))
    long = counts.select(stack)
    return meta.join(long, meta.ordinal == long.o).select(
        "ordinal", "column_name", "data_type", F.col("non_null").cast("bigint")).orderBy("ordinal")


def horizon_fill(fc: DataFrame, types: DataFrame) -> DataFrame:
    """Fill min/max/avg_hour_pNN of each row from all forecasts of the same
    (variable, fecha, id_est) with a known forecast type (the ensemble of
    types), one aggregation keyed by issue hour and station."""
    base = evolve_schema(fc).drop(*[n for _, n, _, _ in stat_columns()])
    valid = orphan_flag(fc, types).where(~F.col("_orphan"))
    aggs = []
    for stat in STATS:
        fn = {"min": F.min, "max": F.max, "avg": F.avg}[stat]
        for h in HORIZONS:
            aggs.append(fn(F.col(horizon_column(h))).cast("float").alias(f"{stat}_hour_p{h:02d}"))
    g = valid.groupBy("variable", "fecha", "id_est").agg(*aggs)
    return base.join(g, ["variable", "fecha", "id_est"], "left").select(
        *base.columns, *[n for _, n, _, _ in stat_columns()])


# -- jobs ---------------------------------------------------------------------

def forecast_columns_from(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_columns(TB.forecasts(spark, folder))


def forecast_type_orphans_from(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_type_orphans(TB.forecasts(spark, folder), TB.forecast_types(spark, folder))


def forecast_orphan_delete_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "forecast_orphan_delete")
    fc = TB.forecasts(spark, folder)
    table = plain_table(spark, f"{root}/forecasts", fc, ["variable"])
    return table.replace(forecast_orphan_delete(table.read(), TB.forecast_types(spark, folder))).select(*fc.columns)


def cascade_delete_forecast_type_from(spark: SparkSession, folder: str, removed: tuple[float, ...] = (5,),
                                      root: str | None = None) -> DataFrame:
    """Remove forecast types and, by cascade, their forecasts; returns the forecasts that stay.

    Forecasts without a type stay, and so do those of a type that the types table
    lacks. Both tables are written to new versions, then swapped in.
    """
    root = root or run_folder(spark, "cascade_delete_forecast_type")
    fc = TB.forecasts(spark, folder)
    forecasts = plain_table(spark, f"{root}/forecasts", fc, ["variable"])
    types = plain_table(spark, f"{root}/forecast_types", TB.forecast_types(spark, folder))
    named = F.coalesce(F.col("id").cast("double").isin([float(i) for i in removed]), F.lit(False))
    gone = type_ids(types.read().where(named))
    kept = forecasts.read().join(gone, F.col("id_tipo_pronostico").cast("double") == F.col("_tid"), "left_anti")
    out = forecasts.replace(kept).select(*fc.columns)
    types.replace(types.read().where(~named))
    return out


def forecast_schema_evolution_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add the missing generated columns to the stored forecasts (new version,
    swap); rerunning finds them present and writes nothing."""
    root = root or run_folder(spark, "forecast_schema_evolution")
    fc = TB.forecasts(spark, folder)
    table = plain_table(spark, f"{root}/forecasts", fc, ["variable"])
    current = table.read()
    evolved = evolve_schema(current)
    if evolved.columns != current.columns:
        current = table.replace(evolved)
    return column_report(current)


def horizon_long_from(spark: SparkSession, folder: str) -> DataFrame:
    return horizon_long(TB.forecasts(spark, folder))


def horizon_stats_from(spark: SparkSession, folder: str) -> DataFrame:
    return horizon_stats(TB.forecasts(spark, folder))


def horizon_fill_from(spark: SparkSession, folder: str) -> DataFrame:
    return horizon_fill(TB.forecasts(spark, folder), TB.forecast_types(spark, folder))


FORECAST_TYPE_ORPHANS_SQL = (
    "SELECT variable, id_tipo_pronostico, count(*) AS n FROM forecasts WHERE id_tipo_pronostico IS NOT NULL "
    "AND CAST(id_tipo_pronostico AS DOUBLE) NOT IN (SELECT CAST(id AS DOUBLE) FROM forecast_types) "
    "GROUP BY ALL ORDER BY n DESC, variable, id_tipo_pronostico")
FORECAST_ORPHAN_DELETE_SQL = (
    "SELECT * FROM forecasts WHERE id_tipo_pronostico IS NULL OR CAST(id_tipo_pronostico AS DOUBLE) IN "
    "(SELECT CAST(id AS DOUBLE) FROM forecast_types)")
CASCADE_DELETE_FORECAST_TYPE_SQL = (
    "SELECT * FROM forecasts f WHERE NOT EXISTS (SELECT 1 FROM forecast_types t WHERE t.id = 5 "
    "AND CAST(t.id AS DOUBLE) = CAST(f.id_tipo_pronostico AS DOUBLE))")
HORIZON_LONG_SQL = (
    "SELECT id, variable, fecha, id_est, id_tipo_pronostico, CAST(h AS INTEGER) AS horizon, "
    "fecha + h * INTERVAL 1 HOUR AS target_fecha, "
    "CASE h " + " ".join(f"WHEN {h} THEN hour_p{h:02d}" for h in HORIZONS) + " END AS val "
    "FROM forecasts, range(1, 25) t(h) WHERE variable = 'forecast_otres'")
HORIZON_STATS_SQL = (
    "SELECT CAST(h.x AS INTEGER) AS horizon, count(l.val) AS n, min(l.val) AS min_val, max(l.val) AS max_val, "
    f"avg(CAST(l.val AS DOUBLE)) AS avg_val FROM range(1, 25) h(x) LEFT JOIN ({HORIZON_LONG_SQL}) l "
    "ON l.horizon = h.x GROUP BY 1 ORDER BY 1")
