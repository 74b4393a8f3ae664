"""Session settings and the shared work folder.

The library never creates a global session; jobs receive one. `build_session`
is a convenience for scripts and tests with the settings the jobs assume:
UTC session time zone (all timestamps are wall-clock `timestamp_ntz`),
adaptive query execution with skew-join splitting, and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: The folders to remove of each open `temporary_tables` block, outermost first.
_BLOCKS: ContextVar[tuple[list[str], ...]] = ContextVar("temporary_tables", default=())


def build_session(master: str | None = None, app: str = "aerolake",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
    }
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings that results depend on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be set to a shared file system (HDFS, object store).
    Only a local-mode session without the setting gets a fresh scratch folder,
    kept as the context's checkpoint folder so later calls find it again.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-ckpt-"))
    return context.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/aerolake/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `staged` writes within this block once the block ends.

    Write or collect the block's results inside it: a DataFrame that still reads such a
    table fails afterwards. Jobs that run over and over, above all streams,
    would otherwise leave tables behind with every run.
    """
    made: list[str] = []
    token = _BLOCKS.set((*_BLOCKS.get(), made))
    try:
        yield
    finally:
        _BLOCKS.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def staged(df: DataFrame, job: str, result: bool = False) -> DataFrame:
    """Write df below the shared folder and read it back.

    Later steps start from the written files, so a lost executor never makes
    them repeat the work behind df, and a table used twice is computed once.
    The table stays until the surrounding `temporary_tables` block ends, if there is one;
    as the `result` of that block, until the next outer one ends.
    """
    path = run_folder(df.sparkSession, job)
    blocks = _BLOCKS.get()[:-1] if result else _BLOCKS.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has completely written this folder."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"
