"""Streaming ingest: saved pages are loaded as they land.

The landing folder is read with a fixed schema as a file stream; every
micro-batch is parsed, decided against the store grown by earlier batches
(insert-if-absent), quarantined and appended in `foreachBatch`. Values are
accepted at any age: there is no watermark, because lateness never makes a
new key invalid and the store's key check is the truth.

Exactly-once: the stream checkpoint records committed batches; a batch that
runs again after a failure first looks up its id in the job's batch log and,
if it was already committed, does nothing. A batch that was stopped between two
writes keeps its first decision: rows that the store lacks are appended, and the
batch's own folder of counts is written anew from the decided rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.timeparse import month_start
from aerolake.operators.availability import availability_matrix, in_range
from aerolake.plans.load import load_pages
from aerolake.session import run_folder, table_path
from aerolake.sources import tables as TB
from aerolake.sources.store import observation_store

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.BinaryType()),
])


def _committed(spark: SparkSession, log: str, batch_id: int) -> bool:
    """Whether the batch log already records this batch (a filtered lookup)."""
    try:
        hits = spark.read.schema("batch_id long").parquet(log).where(F.col("batch_id") == batch_id)
        return hits.limit(1).count() > 0
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise


class PageStreamLoader:
    """foreachBatch handler: load one micro-batch of pages into the store."""

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame, store, availability_root: str | None):
        self.spark = spark
        self.root = root
        self.stations = stations
        self.store = store
        self.availability_root = availability_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log = f"{self.root}/_batches"
        if _committed(self.spark, log, batch_id):
            return
        res = load_pages(self.spark, batch, self.stations, self.store,
                         f"{self.root}/batches/{batch_id}", resume=True)
        if self.availability_root:
            delta = (in_range(res.inserted)
                     .groupBy("variable", "id_est", month_start(F.col("fecha")).alias("month"))
                     .agg(F.count(F.lit(1)).alias("n")))
            delta.write.mode("overwrite").parquet(f"{self.availability_root}/deltas/batch_id={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(log)


def stream_pages(spark: SparkSession, landing: str, handler: Callable[[DataFrame, int], None], root: str,
                 max_files_per_trigger: int | None = None, glob: str | None = None) -> None:
    """Hand everything that has landed in `landing`, a file or a folder of part files,
    to `handler` in micro-batches, then stop (trigger availableNow). `glob` restricts the file names read.

    Rerunning with the same `root` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file source refuses a plain path that names a file, but takes a pattern; this one matches `landing` alone.
    pages = reader.parquet(f"{landing[:-1]}[{landing[-1]}]")
    q = (pages.writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_page_stream(spark: SparkSession, landing: str, stations: DataFrame, store, root: str,
                    availability_root: str | None = None, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> None:
    """Load the landed pages into the store, micro-batch by micro-batch."""
    stream_pages(spark, landing, PageStreamLoader(spark, root, stations, store, availability_root), root, max_files_per_trigger, glob)


def added_rows(store) -> DataFrame:
    """Rows the stream appended (the store's own part above its base)."""
    return store.added().select("variable", "fecha", "id_est", "val")


def availability_table(spark: SparkSession, availability_root: str) -> DataFrame:
    """Initial matrix plus every batch's delta, summed per key."""
    base = spark.read.parquet(f"{availability_root}/initial").select("variable", "id_est", "month", "n")
    try:
        deltas = spark.read.parquet(f"{availability_root}/deltas").select("variable", "id_est", "month", "n")
        base = base.unionByName(deltas)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    return base.groupBy("variable", "id_est", "month").agg(F.sum("n").cast("bigint").alias("n"))


def page_stream_load_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "page_stream_load")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    run_page_stream(spark, table_path(folder, "hourly_pages"), TB.stations(spark, folder), store, root)
    return added_rows(store)


def availability_stream_update_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "availability_stream_update")
    obs = TB.measurements(spark, folder)
    store = observation_store(spark, f"{root}/measurements", base=obs)
    avail = f"{root}/availability"
    try:
        spark.read.parquet(f"{avail}/initial").schema
    except Exception:
        availability_matrix(obs).write.mode("overwrite").parquet(f"{avail}/initial")
    run_page_stream(spark, table_path(folder, "hourly_pages"), TB.stations(spark, folder), store, root,
                    availability_root=avail)
    return availability_table(spark, avail)
