"""Data-quality checks and repairs of the observations store.

Natural key: (variable, fecha, id_est), null station codes forming one group
per (variable, fecha). Primary key: (variable, id, fecha, id_est). The station
reference: measurements.id_est -> stations.id (exact match). Checks never
change data; repairs write a new version and swap it in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.session import run_folder
from aerolake.sources import tables as TB
from aerolake.sources.store import OBS_COLUMNS, observation_store
from aerolake.sources.tables import bounded_broadcast

NATURAL_KEY = ["variable", "fecha", "id_est"]


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct station codes as `sid`, broadcast after a size check."""
    return bounded_broadcast(stations.select(F.col("id").alias("sid")).where("sid is not null").distinct())


def with_known_station(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds `known`: the code equals a station id (null codes are not known)."""
    ids = station_ids(stations)
    j = obs.join(ids, obs.id_est == ids.sid, "left")
    return j.withColumn("known", F.col("sid").isNotNull()).drop("sid")


def orphan_report(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Codes matching no station, null included, with row counts per variable."""
    orphans = obs.join(station_ids(stations), obs.id_est == F.col("sid"), "left_anti")
    return (orphans.groupBy("variable", "id_est").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("variable"), F.asc_nulls_last("id_est")))


def drop_orphans(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose code is null or a station id; unknown codes go."""
    k = with_known_station(obs, stations)
    return k.where(F.col("known") | F.col("id_est").isNull()).select(*OBS_COLUMNS)


def removed_per_variable(obs: DataFrame, stations: DataFrame) -> DataFrame:
    k = with_known_station(obs, stations)
    return k.where(~F.col("known") & F.col("id_est").isNotNull()).groupBy("variable").agg(
        F.count(F.lit(1)).alias("removed"))


def retired_codes(stations: DataFrame) -> DataFrame:
    """Default removal set of the cascade: stations retired (lastyear below 3000)."""
    return stations.where(F.col("lastyear") < 3000).select(F.col("id").alias("sid"))


def cascade_delete(obs: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows of stations not removed; null and unknown codes stay (anti join keeps them)."""
    return obs.join(bounded_broadcast(removed.distinct()), obs.id_est == F.col("sid"), "left_anti")


def key_counts(obs: DataFrame) -> DataFrame:
    return obs.groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("n"))


def duplicate_report(obs: DataFrame) -> DataFrame:
    return key_counts(obs).where(F.col("n") > 1)


def duplicate_top10(obs: DataFrame, k: int = 10) -> DataFrame:
    """Top-k repeated keys per variable; the rank filter lets Spark keep only
    k rows per variable in each task before the shuffle (group limit)."""
    w = Window.partitionBy("variable").orderBy(F.desc("n"), F.asc("fecha"), F.asc_nulls_last("id_est"))
    ranked = duplicate_report(obs).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("variable", F.col("rank").cast("int"), "fecha", "id_est", "n")


def dedup_keep_first(obs: DataFrame) -> DataFrame:
    """One row per natural key: the lowest id, null ids last; of rows with the same id, the lowest val, nulls first.

    Two hash aggregates, each of which merges repeats before its shuffle; nothing is sorted.
    """
    same = obs.groupBy(*NATURAL_KEY, "id").agg(F.min("val").alias("least"), F.bool_or(F.col("val").isNull()).alias("empty"))
    same = same.withColumn("val", F.when(~F.col("empty"), F.col("least")))
    g = same.groupBy(*NATURAL_KEY).agg(F.min("id").alias("id"), F.min_by("val", F.coalesce("id", F.lit(2**63 - 1))).alias("val"))
    return g.select("id", "fecha", "val", "id_est", "variable")


def key_check(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per variable: nulls, duplicate natural and primary keys, orphans, in one scan."""
    k = with_known_station(obs, stations)
    k = k.withColumn("orphan", (~F.col("known") & F.col("id_est").isNotNull()).cast("long"))
    # Level 1: primary key groups (id included), level 2: natural key groups.
    pk = k.groupBy("variable", "fecha", "id_est", "id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("orphan").alias("orph"))
    nk = pk.groupBy("variable", "fecha", "id_est").agg(
        F.sum("c").alias("n"),
        F.sum(F.when(F.col("id").isNull(), F.col("c")).otherwise(0)).alias("null_id"),
        F.sum(F.when(F.col("id").isNotNull() & (F.col("c") > 1), 1).otherwise(0)).alias("dup_pk"),
        F.sum("orph").alias("orph"))
    per = nk.groupBy("variable").agg(
        F.sum("n").alias("rows"),
        F.sum("null_id").alias("null_id"),
        F.sum(F.when(F.col("fecha").isNull(), F.col("n")).otherwise(0)).alias("null_fecha"),
        F.sum(F.when(F.col("id_est").isNull(), F.col("n")).otherwise(0)).alias("null_station"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("dup_natural_keys"),
        F.sum(F.when(F.col("n") > 1, F.col("n") - 1).otherwise(0)).alias("dup_natural_rows"),
        F.sum("dup_pk").alias("dup_primary_keys"),
        F.sum("orph").alias("orphan_rows"))
    cols = ["rows", "null_id", "null_fecha", "null_station", "dup_natural_keys", "dup_natural_rows",
            "dup_primary_keys", "orphan_rows"]
    out = per.select("variable", *[F.col(c).cast("bigint").alias(c) for c in cols])
    return out.withColumn("unique_ok", F.col("dup_natural_keys") == 0) \
              .withColumn("primary_ok", (F.col("dup_primary_keys") == 0) & (F.col("null_id") == 0))


def reference_stats(child: DataFrame, key: str, parent: DataFrame, pkey: str,
                    child_name: str, parent_name: str, as_number: bool = False) -> DataFrame:
    """One line for a declared reference: null, orphan rows and keys, unused parents.

    The child is pre-aggregated to distinct keys before it meets the parent,
    so the join moves one row per key, not per child row.
    """
    kexpr = F.col(key).cast("double") if as_number else F.col(key)
    pexpr = F.col(pkey).cast("double") if as_number else F.col(pkey)
    ck = child.groupBy(kexpr.alias("k")).agg(F.count(F.lit(1)).alias("c"))
    pk = parent.select(pexpr.alias("k")).where("k is not null").distinct().withColumn("p", F.lit(True))
    j = ck.join(pk, "k", "full_outer")
    agg = j.agg(
        F.sum(F.coalesce("c", F.lit(0))).alias("child_rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("c")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("k").isNotNull() & F.col("p").isNull(), F.col("c")).otherwise(0)).alias("orphan_rows"),
        F.sum(F.when(F.col("k").isNotNull() & F.col("p").isNull() & F.col("c").isNotNull(), 1).otherwise(0))
        .alias("orphan_keys"),
        F.sum(F.when(F.col("p").isNotNull() & F.col("c").isNull(), 1).otherwise(0)).alias("parent_unused"))
    cols = ["child_rows", "null_rows", "orphan_rows", "orphan_keys", "parent_unused"]
    return agg.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def integrity_report(obs: DataFrame, stations: DataFrame, forecasts: DataFrame,
                     forecast_types: DataFrame) -> DataFrame:
    a = reference_stats(obs, "id_est", stations, "id", "measurements.id_est", "stations.id")
    b = reference_stats(forecasts, "id_tipo_pronostico", forecast_types, "id",
                        "forecasts.id_tipo_pronostico", "forecast_types.id", as_number=True)
    return a.unionByName(b)


# -- jobs over a folder of tables -------------------------------------------

def orphan_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_report(TB.measurements(spark, folder), TB.stations(spark, folder))


def drop_orphans_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Remove orphan rows; partitions without one keep their files.

    The removed row count per variable is written beside the store.
    """
    root = root or run_folder(spark, "drop_orphans")
    obs, st = TB.measurements(spark, folder), TB.stations(spark, folder)
    store = observation_store(spark, f"{root}/measurements", base=obs)
    current = store.read()
    removed_per_variable(current, st).write.mode("overwrite").parquet(f"{root}/removed_per_variable")
    orphans = with_known_station(current, st).where(~F.col("known") & F.col("id_est").isNotNull())
    return store.rewrite(orphans, lambda rows: drop_orphans(rows, st)).select(*OBS_COLUMNS)


def cascade_delete_from(spark: SparkSession, folder: str, removed: list[str] | None = None,
                        root: str | None = None) -> DataFrame:
    """Remove stations (default: retired ones) and, by cascade, their rows.

    Partitions without a row of theirs keep their files.
    """
    from aerolake.sources.store import plain_table
    root = root or run_folder(spark, "cascade_delete_station")
    obs, st = TB.measurements(spark, folder), TB.stations(spark, folder)
    gone = (spark.createDataFrame([(c,) for c in removed], "sid string") if removed is not None
            else retired_codes(st))
    stations_t = plain_table(spark, f"{root}/stations", st)
    store = observation_store(spark, f"{root}/measurements", base=obs)
    fallen = store.read().join(bounded_broadcast(gone.distinct()), F.col("id_est") == F.col("sid"), "left_semi")
    new_obs = store.rewrite(fallen, lambda rows: cascade_delete(rows, gone))
    stations_t.replace(st.join(bounded_broadcast(gone.distinct()), st.id == F.col("sid"), "left_anti"))
    return new_obs.select(*OBS_COLUMNS)


def duplicate_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_report(TB.measurements(spark, folder))


def duplicate_top10_from(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_top10(TB.measurements(spark, folder))


def dedup_keep_first_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "dedup_keep_first")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return store.rewrite(duplicate_report(store.read()), dedup_keep_first).select(*OBS_COLUMNS)


def key_check_from(spark: SparkSession, folder: str) -> DataFrame:
    return key_check(TB.measurements(spark, folder), TB.stations(spark, folder))


def integrity_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_report(TB.measurements(spark, folder), TB.stations(spark, folder),
                            TB.forecasts(spark, folder), TB.forecast_types(spark, folder))


ORPHAN_REPORT_SQL = ("SELECT variable, id_est, count(*) AS n FROM measurements m WHERE NOT EXISTS "
                     "(SELECT 1 FROM stations s WHERE s.id = m.id_est) GROUP BY ALL "
                     "ORDER BY n DESC, variable, id_est NULLS LAST")
DROP_ORPHANS_SQL = ("SELECT * FROM measurements m WHERE id_est IS NULL OR EXISTS "
                    "(SELECT 1 FROM stations s WHERE s.id = m.id_est)")
CASCADE_DELETE_SQL = ("SELECT * FROM measurements m WHERE NOT EXISTS "
                      "(SELECT 1 FROM stations s WHERE s.lastyear < 3000 AND s.id = m.id_est)")
DUPLICATE_REPORT_SQL = ("SELECT variable, fecha, id_est, count(*) AS n FROM measurements GROUP BY ALL "
                        "HAVING count(*) > 1")
DUPLICATE_TOP10_SQL = (
    "SELECT variable, CAST(rank AS INTEGER) AS rank, fecha, id_est, n FROM (SELECT *, row_number() OVER "
    "(PARTITION BY variable ORDER BY n DESC, fecha, id_est NULLS LAST) AS rank FROM "
    f"({DUPLICATE_REPORT_SQL})) WHERE rank <= 10")
DEDUP_KEEP_FIRST_SQL = (
    "SELECT id, fecha, val, id_est, variable FROM (SELECT *, row_number() OVER (PARTITION BY variable, "
    "fecha, id_est ORDER BY id NULLS LAST) AS r FROM measurements) WHERE r = 1")
KEY_CHECK_SQL = (
    "WITH k AS (SELECT m.*, (m.id_est IS NOT NULL AND s.id IS NULL) AS orphan FROM measurements m "
    "LEFT JOIN (SELECT DISTINCT id FROM stations) s ON m.id_est = s.id), "
    "nk AS (SELECT variable, fecha, id_est, count(*) AS n FROM k GROUP BY ALL), "
    "pk AS (SELECT variable, id, fecha, id_est, count(*) AS n FROM k WHERE id IS NOT NULL GROUP BY ALL), "
    "a AS (SELECT variable, count(*) AS rows, count(*) - count(id) AS null_id, count(*) - count(fecha) "
    "AS null_fecha, count(*) - count(id_est) AS null_station, sum(CAST(orphan AS BIGINT)) AS orphan_rows "
    "FROM k GROUP BY variable), "
    "b AS (SELECT variable, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS dup_natural_keys, "
    "sum(CASE WHEN n > 1 THEN n - 1 ELSE 0 END) AS dup_natural_rows FROM nk GROUP BY variable), "
    "c AS (SELECT variable, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS dup_primary_keys FROM pk GROUP BY variable) "
    "SELECT a.variable, rows, null_id, null_fecha, null_station, dup_natural_keys, dup_natural_rows, "
    "coalesce(dup_primary_keys, 0) AS dup_primary_keys, orphan_rows, dup_natural_keys = 0 AS unique_ok, "
    "coalesce(dup_primary_keys, 0) = 0 AND null_id = 0 AS primary_ok FROM a JOIN b USING (variable) "
    "LEFT JOIN c USING (variable)")
INTEGRITY_REPORT_SQL = (
    "SELECT 'measurements.id_est' AS child, 'stations.id' AS parent, count(*) AS child_rows, "
    "count(*) - count(id_est) AS null_rows, "
    "count(*) FILTER (WHERE id_est IS NOT NULL AND id_est NOT IN (SELECT id FROM stations)) AS orphan_rows, "
    "count(DISTINCT id_est) FILTER (WHERE id_est NOT IN (SELECT id FROM stations)) AS orphan_keys, "
    "(SELECT count(DISTINCT id) FROM stations WHERE id NOT IN (SELECT id_est FROM measurements "
    "WHERE id_est IS NOT NULL)) AS parent_unused FROM measurements "
    "UNION ALL SELECT 'forecasts.id_tipo_pronostico', 'forecast_types.id', count(*), "
    "count(*) - count(id_tipo_pronostico), "
    "count(*) FILTER (WHERE id_tipo_pronostico IS NOT NULL AND CAST(id_tipo_pronostico AS DOUBLE) NOT IN "
    "(SELECT CAST(id AS DOUBLE) FROM forecast_types)), "
    "count(DISTINCT id_tipo_pronostico) FILTER (WHERE CAST(id_tipo_pronostico AS DOUBLE) NOT IN "
    "(SELECT CAST(id AS DOUBLE) FROM forecast_types)), "
    "(SELECT count(DISTINCT id) FROM forecast_types WHERE CAST(id AS DOUBLE) NOT IN "
    "(SELECT CAST(id_tipo_pronostico AS DOUBLE) FROM forecasts WHERE id_tipo_pronostico IS NOT NULL)) "
    "FROM forecasts")
