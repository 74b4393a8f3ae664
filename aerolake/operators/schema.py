"""Schema reports: column lists, data dictionary with profile, conformance.

Schema facts come from the tables' own schemas (metadata, a few hundred
entries at most); profiles are one aggregation pass per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.forecasts import HORIZONS, horizon_column, stat_columns
from aerolake.session import run_folder
from aerolake.sources import tables as TB

TABLES = ["stations", "forecast_types", "measurements", "hourly_pages", "yearly_lines", "forecasts"]

# Declared references: child table.column -> parent table.column.
REFERENCES = {("measurements", "id_est"): "stations.id",
              ("forecasts", "id_tipo_pronostico"): "forecast_types.id"}


LONG_TEXTS = ("body", "line")


def read_all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: TB.read(spark, folder, t) for t in TABLES}


def columns_by_table(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, len(df.columns), list(df.columns)) for name, df in sorted(tables.items())]
    return spark.createDataFrame(rows, "table_name string, n_columns int, columns array<string>") \
        .orderBy("table_name")


def _profile(name: str, df: DataFrame, distinct) -> DataFrame:
    """n_rows, n_null and a distinct count of every column, in one pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"nn{i}"))
        # Long texts are told apart by a digest, so whole pages are not shuffled.
        value = F.sha2(F.col(f"`{c}`").cast("binary"), 256) if c in LONG_TEXTS else F.col(f"`{c}`")
        aggs.append(distinct(value).alias(f"d{i}"))
    a = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                               F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                               (F.col("n_rows") - F.col(f"nn{i}")).alias("n_null"),
                               F.col(f"d{i}").cast("bigint").alias("n_distinct"))
                      for i, c in enumerate(cols)])
    return a.select(F.lit(name).alias("table_name"), "n_rows", F.inline(items))


def schema_dictionary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [_profile(n, df, F.count_distinct) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    refs = F.create_map(*[F.lit(x) for (t, c), p in REFERENCES.items() for x in (f"{t}.{c}", p)])
    return out.select("table_name", F.col("ordinal").cast("int"), "column_name", "data_type",
                      F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"), "n_distinct",
                      F.try_element_at(refs, F.concat_ws(".", "table_name", "column_name")).alias("references"))


def column_hashes(name: str, df: DataFrame) -> DataFrame:
    """Long form: one (table_name, column_name, h) row per cell, h a 64-bit
    hash of the typed value (null for null cells)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
                      for c in df.columns])
    return df.select(F.lit(name).alias("table_name"), F.inline(cells))


def column_profile_approx(spark: SparkSession, tables: dict[str, DataFrame],
                          rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Row, null and approximate distinct counts of every column.

    Each column is one aggregation group holding a HyperLogLog++ sketch (1%
    standard error), merged map-side, so no task ever sees a whole column.
    Columns whose estimate is small are recounted exactly over their few
    distinct hashes, so counts up to `exact_below` are exact.
    """
    parts = [column_hashes(n, df) for n, df in tables.items()]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    est = long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("h").alias("nn"),
        F.approx_count_distinct("h", rsd).alias("approx")).cache()
    limit = 2 * exact_below
    # One name per column at most: a bounded list, so the recount scans only
    # the low-cardinality columns (column pruning reaches the files).
    small = est.where(F.col("approx") <= limit).select("table_name", "column_name").collect()
    recount = [column_hashes(n, df.select(*[r.column_name for r in small if r.table_name == n]))
               for n, df in tables.items() if any(r.table_name == n for r in small)]
    if not recount:
        return _every_column(spark, tables, est.select("table_name", "column_name", F.col("n_rows").cast("bigint"),
                             (F.col("n_rows") - F.col("nn")).cast("bigint").alias("n_null"),
                             F.col("approx").cast("bigint").alias("approx_distinct")))
    exact_long = recount[0]
    for p in recount[1:]:
        exact_long = exact_long.unionByName(p)
    exact = (exact_long.where(F.col("h").isNotNull()).groupBy("table_name", "column_name")
             .agg(F.count_distinct("h").alias("exact")))
    j = est.join(exact, ["table_name", "column_name"], "left")
    return _every_column(spark, tables, j.select("table_name", "column_name", F.col("n_rows").cast("bigint"),
                         (F.col("n_rows") - F.col("nn")).cast("bigint").alias("n_null"),
                         F.coalesce("exact", "approx").cast("bigint").alias("approx_distinct")))


def _every_column(spark: SparkSession, tables: dict[str, DataFrame], profile: DataFrame) -> DataFrame:
    """The profile with zero counts for the columns of empty tables."""
    names = spark.createDataFrame([(n, c) for n, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return names.join(profile, ["table_name", "column_name"], "left").fillna(0, ["n_rows", "n_null", "approx_distinct"])


def expected_layout() -> dict[str, list[tuple[str, str]]]:
    obs = [("id", "bigint"), ("fecha", "timestamp"), ("val", "float"), ("id_est", "string"),
           ("variable", "string")]
    fc = obs + [("id_tipo_pronostico", "int")] + [(horizon_column(h), "float") for h in HORIZONS]
    fc += [(n, "float") for _, n, _, _ in stat_columns()]
    return {"measurements": obs, "forecasts": fc}


def _norm(t: str | None) -> str | None:
    return "timestamp" if t in ("timestamp", "timestamp_ntz", "timestamp_ltz") else t


def schema_conformance(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, expected in expected_layout().items():
        actual = {f.name: f.dataType.simpleString() for f in tables[name].schema.fields}
        exp = dict(expected)
        for col, et in expected:
            at = actual.get(col)
            status = "missing" if at is None else ("ok" if _norm(at) == _norm(et) else "type_mismatch")
            rows.append((name, col, et, at, status))
        for col, at in actual.items():
            if col not in exp:
                rows.append((name, col, None, at, "extra"))
    return spark.createDataFrame(rows, "table_name string, column_name string, expected_type string, "
                                       "actual_type string, status string")


def columns_by_table_from(spark: SparkSession, folder: str) -> DataFrame:
    return columns_by_table(spark, read_all(spark, folder))


def schema_dictionary_from(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Profile every column and save the dictionary as a table."""
    target = target or run_folder(spark, "schema_dictionary") + "/dictionary"
    schema_dictionary(spark, read_all(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def column_profile_approx_from(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile_approx(spark, read_all(spark, folder))


def schema_conformance_from(spark: SparkSession, folder: str) -> DataFrame:
    return schema_conformance(spark, read_all(spark, folder))
