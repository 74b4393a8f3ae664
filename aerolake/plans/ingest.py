"""One lasting store that every source feeds.

The store, its id reservations and the record of each load lie below one root
folder. Yearly files are loaded first, then saved pages; what is stored already is
never loaded again, whichever job brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.ids import IdCounter
from aerolake.plans.load import load_pages
from aerolake.session import finished, run_folder
from aerolake.sources import tables as TB
from aerolake.sources.store import observation_store
from aerolake.sources.yearly import load_lines


def ingest_landing_zone(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all yearly files, then all saved pages, into the store below `root`.

    Returns the rows that this run added, with their ids and source ('yearly' or
    'pages'). A run that was stopped goes on when it is started again with the same
    `root`, and returns what one uninterrupted run would; after a finished run, a
    new one looks at the whole landing zone again.
    """
    root = root or run_folder(spark, "landing_zone_ingest")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    number = 0
    while finished(spark, f"{root}/loads/ingest-{number:06d}/done"):
        number += 1
    run = f"{root}/loads/ingest-{number:06d}"
    # A rejected cell is quarantined once: the folder holds those of the last run over the whole landing zone.
    yearly = load_lines(spark, TB.yearly_lines(spark, folder), TB.stations(spark, folder), store, f"{run}/yearly", resume=True, quarantine=f"{root}/quarantine/yearly")
    pages = load_pages(spark, TB.hourly_pages(spark, folder), TB.stations(spark, folder), store, f"{run}/pages", resume=True, quarantine=f"{root}/quarantine/pages")
    columns = ["id", "variable", "fecha", "id_est", "val"]
    added = yearly.inserted.select(*columns, F.lit("yearly").alias("source")).unionByName(pages.inserted.select(*columns, F.lit("pages").alias("source")))
    added.groupBy("source", "variable").count().coalesce(1).write.mode("overwrite").parquet(f"{run}/done")
    return added


def store_next_ids(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all saved pages with ids from the store's counter; returns where each variable's ids stood and stand.

    One row per variable: first_id (before the load), n_added, next_id (where the next load may start).
    """
    root = root or run_folder(spark, "store_next_ids")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    counter = IdCounter(store)
    before = spark.createDataFrame(list(counter.next_ids().items()), "variable string, first_id long")
    added = load_pages(spark, TB.hourly_pages(spark, folder), TB.stations(spark, folder), store, f"{root}/loads/all").inserted
    after = counter.reservations().groupBy("variable").agg(F.max("next_id").alias("next_id"))
    counts = added.groupBy("variable").agg(F.count(F.lit(1)).alias("n_added"))
    joined = after.join(before, "variable", "left").join(counts, "variable", "left")
    return joined.select("variable", F.coalesce("first_id", F.lit(1)).cast("long").alias("first_id"),
                         F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added"), F.col("next_id").cast("long"))
