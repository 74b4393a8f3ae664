"""Climatology: mean value per variable, station, calendar month and hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import run_folder
from aerolake.sources import tables as TB


def climatology(obs: DataFrame) -> DataFrame:
    rows = obs.where(F.col("val").isNotNull() & F.col("id_est").isNotNull())
    return rows.groupBy(
        "variable", "id_est",
        F.month("fecha").cast("int").alias("mes"),
        F.hour("fecha").cast("int").alias("hora"),
    ).agg(F.avg(F.col("val").cast("double")).alias("val"), F.count(F.lit(1)).alias("n"))


def climatology_from(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Compute and store the climatology table (partitioned by variable)."""
    target = target or run_folder(spark, "climatology") + "/climatology"
    climatology(TB.measurements(spark, folder)).write.mode("overwrite").partitionBy("variable").parquet(target)
    return spark.read.parquet(target).select("variable", "id_est", "mes", "hora", "val", "n")


CLIMATOLOGY_SQL = ("SELECT variable, id_est, CAST(month(fecha) AS INTEGER) AS mes, "
                   "CAST(hour(fecha) AS INTEGER) AS hora, avg(CAST(val AS DOUBLE)) AS val, count(*) AS n "
                   "FROM measurements WHERE val IS NOT NULL AND id_est IS NOT NULL GROUP BY ALL")
