"""Versioned Parquet tables: appends, and rewrites that swap in atomically.

A table lives under one root folder. Each version has a folder of data, and a
commit log (`_commits`, small JSON files written by Spark jobs, which publish
their files only at job commit) names them. A rewrite writes a new folder and
only then commits it, so readers of the old version are never disturbed, a
stopped rewrite leaves the table as it was, and nothing is overwritten while it
is read.

A commit names the partitions that it replaces, or none if it replaces all. The
table holds the rows of every version whose partition no later one replaced: a
repair writes only the partitions that it changes, and the files of all others
stay as they are.

A rewrite can keep the rows that it replaces. They are written before the commit,
under its name, and count only once it is made: a stopped rewrite leaves none.

Version 0 may sit on top of a read-only base table (for example a store
snapshot delivered elsewhere): reads return base ∪ rows appended at the root.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fecha", T.TimestampNTZType()),
    T.StructField("val", T.FloatType()),
    T.StructField("id_est", T.StringType()),
    T.StructField("variable", T.StringType()),
])
OBS_COLUMNS = [f.name for f in OBS_SCHEMA.fields]
OBS_PARTITIONS = ["variable", "year"]

_COMMIT_SCHEMA = "version int, folder string, replaced array<struct<variable: string, year: int>>, committed_at timestamp"

#: A partition of the observations store: variable and year.
Partition = tuple[str, int]


def year_of(fecha: Column) -> Column:
    """The year that an observation is stored under; rows without a time lie under year 0."""
    return F.coalesce(F.year(fecha), F.lit(0)).cast("int")


def partitions_of(obs: DataFrame) -> list[Partition]:
    """Partitions that hold the given rows: at most variables x years."""
    return [tuple(r) for r in obs.select("variable", year_of(F.col("fecha"))).distinct().collect()]


def within(partitions: list[Partition], year: Column) -> Column:
    """Whether a row lies in one of the partitions; reaches scans as a filter on partition columns."""
    years: dict[str, list[int]] = {}
    for variable, y in partitions:
        years.setdefault(variable, []).append(y)
    found = F.lit(False)
    for variable, ys in sorted(years.items(), key=str):
        found = found | (F.col("variable").eqNullSafe(F.lit(variable)) & year.isin(sorted(ys)))
    return found


def _time_range(partitions: list[Partition]) -> Column:
    """The time span of the partitions, which scans of a table without partition columns can use."""
    years = [y for _, y in partitions]
    if not years or min(years) < 1:
        return F.lit(True)
    first, after = (F.lit(_dt.datetime(y, 1, 1)).cast("timestamp_ntz") for y in (min(years), min(max(years), 9998) + 1))
    return (F.col("fecha") >= first) & ((F.col("fecha") < after) if max(years) < 9999 else F.lit(True))


@dataclass
class Version:
    number: int
    folder: str
    replaced: list[Partition] | None  # none: all


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None,
                 partition_by: list[str] | None = None, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []
        self.base = base

    # -- commit log ---------------------------------------------------------
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> list[Row]:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(self._log_path()).collect()
        except Exception as e:  # no log yet: a new table
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            return []

    def versions(self) -> list[Version]:
        """The versions that the table is read from, oldest first: the last full one and those since."""
        log = self._log()
        found = [Version(0, "v00000000", None)]
        for r in sorted(log, key=lambda r: r.version):
            version = Version(r.version, r.folder, None if r.replaced is None else [tuple(p) for p in r.replaced])
            found = [version] if version.replaced is None else [*found, version]
        return found

    def _publish(self, df: DataFrame, replaced: list[Partition] | None, old_rows: DataFrame | None = None) -> DataFrame:
        """Write df as a new version, and old_rows as the history of its commit, then commit it."""
        number = self.versions()[-1].number + 1
        folder = f"v{number:08d}-{uuid.uuid4().hex[:8]}"  # a stopped attempt leaves a folder that no commit names
        self._write(df, f"{self.root}/{folder}", "errorifexists")
        if old_rows is not None:
            old_rows.write.parquet(f"{self.root}/_history/version={folder}")
        row = [(number, folder, replaced, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._log_path())
        return self.read()

    # -- reads --------------------------------------------------------------
    def _read_folder(self, folder: str) -> DataFrame | None:
        """The rows of a version with their partition columns; none if nothing was written yet."""
        reader = self.spark.read
        if self.schema is not None:
            fields = list(self.schema.fields)
            if "year" in self.partition_by:
                fields.append(T.StructField("year", T.IntegerType()))
            reader = reader.schema(T.StructType(fields))
        try:
            df = reader.parquet(f"{self.root}/{folder}")
            df.schema  # resolve now so a missing folder is noticed here
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise
        if self.schema is not None:
            return df
        # Base columns keep their positions; added columns follow in stored order.
        first = [c for c in (self.base.columns if self.base is not None else []) if c in df.columns]
        rest = [c for c in df.columns if c not in first and c not in self.partition_by]
        return df.select(*first, *rest, *[c for c in self.partition_by if c not in first])

    def read(self, partitions: list[Partition] | None = None) -> DataFrame:
        """Current contents, or those of some partitions of the observations store."""
        return self._contents(partitions, with_base=True)

    def added(self) -> DataFrame:
        """Rows of the current contents that do not come from the base table."""
        return self._contents(None, with_base=False)

    def _contents(self, partitions: list[Partition] | None, with_base: bool) -> DataFrame:
        versions = self.versions()
        parts = [(self._read_folder(v.folder), F.col("year"), v) for v in versions]
        if versions[0].number == 0 and self.base is not None and with_base:
            names = self.schema.fieldNames() if self.schema is not None else self.base.columns
            parts.insert(0, (self.base.select(*names), year_of(F.col("fecha")), versions[0]))
        out = None
        for df, year, version in parts:
            if df is None:
                continue
            later = [p for v in versions if v.number > version.number for p in v.replaced]
            if later:
                df = df.where(~within(later, year))
            if partitions is not None:
                df = df.where(within(partitions, year) & _time_range(partitions))
            if self.schema is not None:
                df = df.select(*self.schema.fieldNames())
            out = df if out is None else out.unionByName(df)
        if out is None:
            if self.schema is None:
                raise ValueError(f"empty table without a schema: {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return out

    def history(self, schema: str) -> DataFrame:
        """The rows that committed rewrites kept, with the version that replaced them."""
        committed = [r.folder for r in self._log()]
        try:
            kept = self.spark.read.schema(f"{schema}, version string").parquet(f"{self.root}/_history")
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            return self.spark.createDataFrame([], f"{schema}, version string")
        return kept.where(F.col("version").isin(committed))

    # -- writes -------------------------------------------------------------
    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        gathered = "year" in self.partition_by and "year" in df.columns
        if self.schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if "year" in self.partition_by:
            df = df.withColumn("year", year_of(F.col("fecha")))
        if self.partition_by:
            # Rebalancing brings small partitions together and splits large ones,
            # so files are few, and no task writes a whole large partition.
            even = df if gathered else df.hint("rebalance", *[F.col(c) for c in self.partition_by])
            even.write.mode(mode).partitionBy(*self.partition_by).parquet(path)
        else:
            df.write.mode(mode).parquet(path)

    def append(self, df: DataFrame) -> None:
        """Add rows to the current version (files appear at job commit).

        Observations that have the column `year` are taken to lie together by partition already, and are not shuffled.
        """
        self._write(df, f"{self.root}/{self.versions()[-1].folder}", "append")

    def replace(self, df: DataFrame) -> DataFrame:
        """Write df as a new version, then swap it in; returns the new contents.

        df may read the current version: that folder is left untouched.
        """
        return self._publish(df, None)

    def rewrite(self, changed: DataFrame, change: Callable[[DataFrame], DataFrame], old_rows: DataFrame | None = None) -> DataFrame:
        """Write anew only the partitions that hold a row of `changed`; returns the new contents.

        `change` gets the rows of those partitions and returns what they shall hold.
        `old_rows` are kept in the table's history.
        """
        touched = partitions_of(changed)
        return self._publish(change(self.read(touched)), touched, old_rows) if touched else self.read()


def observation_store(spark: SparkSession, root: str, base: DataFrame | None = None) -> VersionedTable:
    """The long observations store, partitioned by variable and year."""
    return VersionedTable(spark, root, OBS_SCHEMA, OBS_PARTITIONS, base)


def plain_table(spark: SparkSession, root: str, base: DataFrame | None,
                partition_by: list[str] | None = None) -> VersionedTable:
    """A versioned table whose columns are as stored (dimensions, forecasts);
    a rewrite may change its columns (schema evolution)."""
    return VersionedTable(spark, root, None, partition_by, base)
