"""Named Parquet tables of a folder, read lazily with pushdown and pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import table_path

STORE_COLUMNS = ["id", "fecha", "val", "id_est", "variable"]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "measurements")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension; codes match exactly."""
    return read(spark, folder, "stations")


def forecast_types(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "forecast_types")


def forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "forecasts")


def hourly_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "hourly_pages")


def yearly_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "yearly_lines")


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint only after checking the row count is within a bound.

    Dimensions (stations, forecast types) are small by nature, but the size is
    checked rather than assumed; above the bound the join stays a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
