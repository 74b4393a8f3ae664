"""The variable registry with each variable's row count in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import registry as R
from aerolake.sources import tables as TB


def variable_registry(obs: DataFrame) -> DataFrame:
    reg = R.registry_frame(obs.sparkSession)
    counts = obs.groupBy("variable").agg(F.count(F.lit(1)).alias("c"))
    j = reg.join(counts, "variable", "left")
    return j.select("parameter", "variable", "kind", "short", "label",
                    F.coalesce("c", F.lit(0)).cast("bigint").alias("n_rows"))


def variable_registry_from(spark: SparkSession, folder: str) -> DataFrame:
    return variable_registry(TB.measurements(spark, folder))
