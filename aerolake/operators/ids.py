"""Surrogate ids: the next free id per variable, kept between loads.

A load reserves a block of ids for each variable before it uses them. The
reservations are a table beside the store, so no load reads the store's ids, and an
id is never given twice: after a stop, the rest of a block stays unused. They also
tell which load brought a row. Loads of one store run one after the other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import run_folder
from aerolake.sources import tables as TB
from aerolake.sources.store import VersionedTable, observation_store


def next_id(obs: DataFrame) -> DataFrame:
    return obs.groupBy("variable").agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint").alias("next_id"))


class IdCounter:
    """Hands out ids for new rows of a store."""

    SCHEMA = "variable string, first_id long, next_id long, load string, reserved_at timestamp"

    def __init__(self, store: VersionedTable):
        self.store = store
        self.path = f"{store.root}/_next_ids"

    def reservations(self) -> DataFrame:
        """Every block of ids given so far; the first ones stand for the rows that the store held before."""
        spark = self.store.spark
        try:
            return spark.read.schema(self.SCHEMA).json(self.path)
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
        self._record({r.variable: (1, r.next_id) for r in next_id(self.store.read()).collect()}, "stored before")
        return spark.read.schema(self.SCHEMA).json(self.path)

    def _record(self, blocks: dict[str, tuple[int, int]], load: str) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(variable, first, after, load, now) for variable, (first, after) in blocks.items()]
        self.store.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").json(self.path)

    def next_ids(self) -> dict[str, int]:
        """Where the next load may start; one entry for each variable."""
        return dict(self.reservations().groupBy("variable").agg(F.max("next_id")).collect())

    def reserve(self, variables: list[str], size: int, load: str) -> dict[str, int]:
        """Reserve `size` ids for each of the variables; returns the first one of each."""
        following = self.next_ids()
        first = {v: following.get(v, 1) for v in variables}
        self._record({v: (n, n + size) for v, n in first.items()}, load)
        return first


def assign_ids(obs: DataFrame, following: DataFrame | None = None) -> DataFrame:
    """Fill null ids with new ids unique within the variable and >= next_id.

    Offsets come from `monotonically_increasing_id`: gaps are allowed, no task sees
    all rows of a variable. `following` (variable, next_id) spares a look at all ids.
    """
    tagged = obs.withColumn("_row", F.monotonically_increasing_id())
    following = next_id(obs) if following is None else following
    j = tagged.join(following, "variable", "left")
    new_id = F.when(F.col("id").isNull(), F.coalesce("next_id", F.lit(1)) + F.col("_row")).otherwise(F.col("id"))
    return j.select(new_id.cast("bigint").alias("id"), "fecha", "val", "id_est", "variable")


def fill_missing_ids(store: VersionedTable, changed: DataFrame, change=lambda rows: rows) -> DataFrame:
    """Rewrite the partitions of `changed`, first by `change`, with ids for rows that lack one."""
    counter = IdCounter(store)
    before = counter.next_ids()
    following = store.spark.createDataFrame(list(before.items()), "variable string, next_id long")
    out = store.rewrite(changed, lambda rows: assign_ids(change(rows), F.broadcast(following)))
    after = dict(next_id(out).collect())
    counter._record({v: (before.get(v, 1), n) for v, n in after.items() if n > before.get(v, 1)}, "missing ids")
    return out


def next_id_from(spark: SparkSession, folder: str) -> DataFrame:
    return next_id(TB.measurements(spark, folder))


def assign_ids_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fill every missing id of the store; partitions without one keep their files."""
    root = root or run_folder(spark, "assign_ids")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return fill_missing_ids(store, store.read().where("id is null"))


NEXT_ID_SQL = "SELECT variable, coalesce(max(id), 0) + 1 AS next_id FROM measurements GROUP BY variable"
