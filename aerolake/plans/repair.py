"""Check-and-repair of the store and of forecasts against forecast types.

`policy='report'` changes nothing and counts; `policy='drop'` writes the
repaired table as a new version and swaps it in (never overwriting what the
job reads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import ids as IDS
from aerolake.operators import quality as Q
from aerolake.operators.forecasts import orphan_flag
from aerolake.session import run_folder
from aerolake.sources import tables as TB
from aerolake.sources.store import observation_store, plain_table

POLICIES = ("report", "drop")


def _counts(obs: DataFrame, name: str) -> DataFrame:
    return obs.groupBy("variable").agg(F.count(F.lit(1)).alias(name))


def table_repair(obs: DataFrame, stations: DataFrame, policy: str = "report") -> tuple[DataFrame, DataFrame]:
    """Returns (summary per variable, repaired store rows)."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    k = Q.with_known_station(obs, stations)
    base = k.groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.sum((~F.col("known") & F.col("id_est").isNotNull()).cast("long")).alias("orphan_rows"),
        F.sum(F.col("id_est").isNull().cast("long")).alias("null_station_rows"),
        F.sum(F.col("id").isNull().cast("long")).alias("null_id_all"))
    if policy == "report":
        dups = Q.key_counts(obs).groupBy("variable").agg(F.sum(F.col("n") - 1).alias("duplicate_rows"))
        s = base.join(dups, "variable", "left").select(
            "variable", F.lit("report").alias("policy"), "rows_in", "orphan_rows", "null_station_rows",
            "duplicate_rows", F.col("null_id_all").alias("null_id_rows"), F.col("rows_in").alias("rows_out"))
        return _typed(s), obs
    kept = Q.drop_orphans(obs, stations)
    dups = Q.key_counts(kept).groupBy("variable").agg(F.sum(F.col("n") - 1).alias("duplicate_rows"))
    deduped = Q.dedup_keep_first(kept)
    nulls = deduped.groupBy("variable").agg(F.sum(F.col("id").isNull().cast("long")).alias("null_id_rows"),
                                            F.count(F.lit(1)).alias("rows_out"))
    repaired = IDS.assign_ids(deduped)
    s = (base.join(dups, "variable", "left").join(nulls, "variable", "left")
         .select("variable", F.lit("drop").alias("policy"), "rows_in", "orphan_rows", "null_station_rows",
                 "duplicate_rows", "null_id_rows", "rows_out"))
    return _typed(s), repaired


def _typed(s: DataFrame) -> DataFrame:
    cols = ["rows_in", "orphan_rows", "null_station_rows", "duplicate_rows", "null_id_rows", "rows_out"]
    return s.select("variable", "policy", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def table_repair_from(spark: SparkSession, folder: str, policy: str = "report",
                      root: str | None = None) -> DataFrame:
    obs, st = TB.measurements(spark, folder), TB.stations(spark, folder)
    if policy == "report":
        return table_repair(obs, st, policy)[0]
    root = root or run_folder(spark, "table_repair")
    store = observation_store(spark, f"{root}/measurements", base=obs)
    current = store.read()
    table_repair(current, st, policy)[0].write.mode("overwrite").parquet(f"{root}/repair_summary")
    repeated = Q.duplicate_report(current).select("variable", "fecha")
    faulty = Q.with_known_station(current, st).where((~F.col("known") & F.col("id_est").isNotNull()) | F.col("id").isNull())
    IDS.fill_missing_ids(store, faulty.select("variable", "fecha").unionByName(repeated),
                         lambda rows: Q.dedup_keep_first(Q.drop_orphans(rows, st)))
    return spark.read.parquet(f"{root}/repair_summary")


def forecast_type_repair(fc: DataFrame, types: DataFrame, policy: str = "report") -> tuple[DataFrame, DataFrame]:
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    f = orphan_flag(fc, types)
    s = f.groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.sum(F.col("id_tipo_pronostico").isNull().cast("long")).alias("null_type_rows"),
        F.sum(F.col("_orphan").cast("long")).alias("orphan_rows"))
    out = F.col("rows_in") if policy == "report" else F.col("rows_in") - F.col("orphan_rows")
    s = s.select("variable", *[F.col(c).cast("bigint") for c in ("rows_in", "null_type_rows", "orphan_rows")],
                 out.cast("bigint").alias("rows_out"))
    kept = fc if policy == "report" else f.where(~F.col("_orphan")).drop("_orphan")
    return s, kept


def forecast_type_repair_from(spark: SparkSession, folder: str, policy: str = "report",
                              root: str | None = None) -> DataFrame:
    fc, types = TB.forecasts(spark, folder), TB.forecast_types(spark, folder)
    if policy == "report":
        return forecast_type_repair(fc, types, policy)[0]
    root = root or run_folder(spark, "forecast_type_repair")
    table = plain_table(spark, f"{root}/forecasts", fc, ["variable"])
    summary, kept = forecast_type_repair(table.read(), types, policy)
    summary.write.mode("overwrite").parquet(f"{root}/repair_summary")
    table.replace(kept)
    return spark.read.parquet(f"{root}/repair_summary")
