"""Corrections: stored values brought up to date with what the source publishes now.

Loads never overwrite, so a value that the source corrects later stays wrong in the
store. This job writes the last published value into every stored row of its key. It
rewrites only the partitions (variable and year) that hold such rows, and keeps each
replaced row in the store's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import cells as C
from aerolake.plans.load import ARRIVAL, KEY, all_cells, mark_stored
from aerolake.session import run_folder, staged
from aerolake.sources import tables as TB
from aerolake.sources.store import VersionedTable, observation_store, partitions_of

#: A replaced row as it was, with the value that took its place and the page that published it.
REPLACED = "id long, fecha timestamp_ntz, val float, id_est string, variable string, new_val float, page_id long"


def published_values(cells: DataFrame) -> DataFrame:
    """The last ok cell of every key: KEY, new_val, page_id. Cells without a value erase nothing."""
    last = F.max(F.struct(*ARRIVAL, "val")).alias("last")
    found = cells.where((F.col("outcome") == C.OK) & F.col("id_est").isNotNull()).groupBy(*KEY).agg(last)
    return found.select(*KEY, F.col("last.val").alias("new_val"), F.col("last.page_id").alias("page_id"))


def outdated_rows(obs: DataFrame, published: DataFrame) -> DataFrame:
    """Stored rows whose value is missing or another than the published one, with new_val and page_id."""
    val = F.col("val")
    return obs.join(published, KEY).where(val.isNull() | F.isnan(val) | (val != F.col("new_val")))


def correct_store(store: VersionedTable, cells: DataFrame) -> DataFrame:
    """Write the published values into the outdated rows of the store.

    Returns one row per corrected key: KEY, new_val, n_rows (its outdated rows) and
    page_id. A second run finds nothing to correct. A run that is stopped before its
    commit leaves the store and its history as they were.
    """
    # Cells of keys that the store lacks correct nothing; they drop out before the last cell of each key is looked for.
    loadable = cells.where((F.col("outcome") == C.OK) & F.col("id_est").isNotNull()).select(*KEY, *ARRIVAL, "val", "outcome")
    published = staged(published_values(mark_stored(loadable, store.read()).where("stored")), "published-values")
    outdated = staged(outdated_rows(store.read(partitions_of(published)), published), "outdated-rows")
    corrected = outdated.groupBy(*KEY).agg(F.first("new_val").alias("new_val"), F.count(F.lit(1)).alias("n_rows"), F.first("page_id").alias("page_id"))

    def correct(rows: DataFrame) -> DataFrame:
        joined = rows.join(corrected.select(*KEY, "new_val"), KEY, "left")
        return joined.withColumn("val", F.coalesce("new_val", "val")).drop("new_val")

    store.rewrite(outdated, correct, old_rows=outdated.select("id", "fecha", "val", "id_est", "variable", "new_val", "page_id"))
    return corrected


def correct_from_pages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Correct the store from every saved page. With `root` the store below it is kept."""
    root = root or run_folder(spark, "source_corrections")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return correct_store(store, all_cells(spark, folder))
