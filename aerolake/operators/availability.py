"""Monthly availability: stored hours per month, null values and repeats counted.

The fixed range is [2000-01-01 00:00, 2025-12-31 00:00]; the upper bound is
midnight, so later hours of the last day are out. Counting is a partial +
final hash aggregation; the month spine is a 312-row generated axis.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.timeparse import month_start
from aerolake.operators.params import (ALL_STATIONS, AVAILABILITY_FROM, AVAILABILITY_TO,
                                       DEFAULT_STATION, DEFAULT_VARIABLE, sql_ts, ts)
from aerolake.session import run_folder
from aerolake.sources import tables as TB


def in_range(obs: DataFrame, lo: datetime = AVAILABILITY_FROM, hi: datetime = AVAILABILITY_TO) -> DataFrame:
    return obs.where(F.col("fecha").between(ts(lo), ts(hi)))


def availability(obs: DataFrame, variable: str, station: str | None = None) -> DataFrame:
    """Monthly counts for one variable, one station or all (station None / 'all_stations')."""
    rows = in_range(obs).where(F.col("variable") == F.lit(variable))
    if station is not None and station != ALL_STATIONS:
        rows = rows.where(F.col("id_est") == F.lit(station))
    return (rows.groupBy(month_start(F.col("fecha")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("month"))


def availability_matrix(obs: DataFrame) -> DataFrame:
    """Counts for every (variable, station, month) in one pass."""
    return (in_range(obs)
            .groupBy("variable", "id_est", month_start(F.col("fecha")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def month_axis(spark: SparkSession, first: datetime = datetime(2000, 1, 1),
               n_months: int = 312) -> DataFrame:
    """Generated axis of month starts."""
    return spark.range(n_months).select(
        F.add_months(F.lit(first.date()), F.col("id").cast("int")).cast("timestamp_ntz").alias("month"))


def availability_spine(obs: DataFrame, variable: str, station: str) -> DataFrame:
    counts = availability(obs, variable, station)
    axis = month_axis(obs.sparkSession)
    return (axis.join(counts, "month", "left")
            .select("month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")).orderBy("month"))


def write_matrix(matrix: DataFrame, path: str) -> DataFrame:
    """Store the matrix partitioned by variable and read it back."""
    matrix.write.mode("overwrite").partitionBy("variable").parquet(path)
    spark = matrix.sparkSession
    return spark.read.parquet(path).select("variable", "id_est", "month", "n")


def availability_station_from(spark: SparkSession, folder: str, variable: str = DEFAULT_VARIABLE,
                              station: str = DEFAULT_STATION) -> DataFrame:
    return availability(TB.measurements(spark, folder), variable, station)


def availability_all_from(spark: SparkSession, folder: str, variable: str = DEFAULT_VARIABLE) -> DataFrame:
    return availability(TB.measurements(spark, folder), variable, None)


def availability_spine_from(spark: SparkSession, folder: str, variable: str = DEFAULT_VARIABLE,
                            station: str = DEFAULT_STATION) -> DataFrame:
    return availability_spine(TB.measurements(spark, folder), variable, station)


def availability_matrix_from(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "availability_matrix") + "/availability"
    return write_matrix(availability_matrix(TB.measurements(spark, folder)), target)


_RANGE = f"fecha BETWEEN {sql_ts(AVAILABILITY_FROM)} AND {sql_ts(AVAILABILITY_TO)}"
_MONTH = "CAST(date_trunc('month', fecha) AS TIMESTAMP)"

AVAILABILITY_ALL_SQL = (f"SELECT {_MONTH} AS month, count(*) AS n FROM measurements "
                        f"WHERE variable = '{DEFAULT_VARIABLE}' AND {_RANGE} GROUP BY 1 ORDER BY 1")
AVAILABILITY_STATION_SQL = (f"SELECT {_MONTH} AS month, count(*) AS n FROM measurements "
                            f"WHERE variable = '{DEFAULT_VARIABLE}' AND id_est = '{DEFAULT_STATION}' "
                            f"AND {_RANGE} GROUP BY 1 ORDER BY 1")
AVAILABILITY_MATRIX_SQL = (f"SELECT variable, id_est, {_MONTH} AS month, count(*) AS n "
                           f"FROM measurements WHERE {_RANGE} GROUP BY ALL")
AVAILABILITY_SPINE_SQL = (
    "WITH axis AS (SELECT CAST(m AS TIMESTAMP) AS month FROM "
    "generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) t(m)), "
    f"c AS ({AVAILABILITY_STATION_SQL.replace(' ORDER BY 1', '')}) "
    "SELECT axis.month, coalesce(c.n, 0) AS n FROM axis LEFT JOIN c USING (month) ORDER BY 1")
