"""What the store lacks: gaps in its series, and source values that it misses or holds differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.plans.load import KEY, first_fetches, first_per_key, hour_number, missing_from_store
from aerolake.functions import cells as C
from aerolake.operators.params import ts
from aerolake.session import run_folder, staged
from aerolake.sources import pages as PG
from aerolake.sources import tables as TB
from aerolake.sources.yearly import LINE, line_cells


def series_gaps(obs: DataFrame, fillable: DataFrame) -> DataFrame:
    """Every unbroken run of missing hours between two stored hours of a (variable, station) series.

    `fillable` has the hours that could be added (variable, fecha, id_est), none of
    them stored. Both go through one window over each series: an hour belongs to the gap
    after the last stored hour before it. A series has no more rows than hours, repeats count once.
    """
    hour = hour_number(F.col("fecha"))
    whole = F.col("id_est").isNotNull() & (F.timestamp_add("HOUR", hour, ts("1970-01-01 00:00:00")) == F.col("fecha"))
    stored = obs.where(whole).select("variable", "id_est", hour.alias("hour")).distinct().withColumn("stored", F.lit(True))
    missing = fillable.select("variable", "id_est", hour.alias("hour"), F.lit(False).alias("stored"))
    before = Window.partitionBy("variable", "id_est").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    rows = stored.unionByName(missing).withColumn("after", F.max(F.when(F.col("stored"), F.col("hour"))).over(before))
    gaps = rows.where("after is not null").groupBy("variable", "id_est", "after").agg(
        F.max(F.when(F.col("stored"), F.col("hour"))).alias("until"), F.count_if(~F.col("stored")).alias("in_pages"))
    at = lambda n: F.timestamp_add("HOUR", n, ts("1970-01-01 00:00:00"))
    return gaps.where(F.col("until") - F.col("after") > 1).select(
        "variable", "id_est", at(F.col("after") + 1).alias("gap_start"), at(F.col("until") - 1).alias("gap_end"),
        (F.col("until") - F.col("after") - 1).cast("long").alias("hours"), "in_pages")


def source_values(spark: SparkSession, folder: str) -> DataFrame:
    """The value that each source gives first for a key: source, variable, fecha, id_est, val."""
    stations = TB.stations(spark, folder)
    pages = first_fetches(PG.page_series(PG.packed_pages(TB.hourly_pages(spark, folder)), stations))
    lines = first_per_key(line_cells(TB.yearly_lines(spark, folder), stations).where(F.col("outcome") == C.OK), LINE)
    named = lambda df, name: df.select(F.lit(name).alias("source"), *KEY, "val")
    return named(pages, "pages").unionByName(named(lines, "yearly"))


def compare_with_store(values: DataFrame, obs: DataFrame) -> DataFrame:
    """Each source value with `state`: missing from the store, equal to a stored value, or different from all."""
    stored = obs.where("id_est is not null").select(*KEY, F.col("val").alias("stored_val"), F.lit(True).alias("found")).distinct()
    joined = values.join(stored, KEY, "left")
    per = joined.groupBy("source", *KEY).agg(F.first("val").alias("val"), F.count("found").alias("n"),
                                             F.coalesce(F.bool_or(F.col("val") == F.col("stored_val")), F.lit(False)).alias("equal"))
    state = F.when(F.col("n") == 0, "missing").when(F.col("equal"), "equal").otherwise("different")
    return per.select("source", *KEY, "val", state.alias("state"))


def store_source_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Counts per source, variable and year; every differing key goes to the table `differing` below `root`.

    That table has a row for each stored value of such a key.
    """
    root = root or run_folder(spark, "store_source_audit")
    obs = TB.measurements(spark, folder)
    compared = staged(compare_with_store(source_values(spark, folder), obs), "compared-sources")
    different = compared.where("state = 'different'").select("source", *KEY, F.col("val").alias("source_val"))
    different.join(obs.select("id", *KEY, F.col("val").alias("stored_val")), KEY).write.mode("overwrite").parquet(f"{root}/differing")
    count = lambda state: F.count_if(F.col("state") == state)
    return compared.groupBy("source", "variable", F.year("fecha").alias("year")).agg(
        F.count(F.lit(1)).alias("n_source"), count("missing").alias("n_missing"), count("equal").alias("n_equal"), count("different").alias("n_different"))


def series_gaps_from(spark: SparkSession, folder: str) -> DataFrame:
    return series_gaps(TB.measurements(spark, folder), missing_from_store(spark, folder))
