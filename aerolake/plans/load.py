"""Loading page cells into the store with insert-if-absent semantics.

Natural key (variable, fecha, id_est). Among ok cells, the first arrival of
a key (order: fetched_at, page_id, row_no, col_no) is inserted when the store
lacks the key; every other ok cell is a duplicate; rejected cells keep their
reason and go to a quarantine table. Stored rows are never changed.

The stored keys become bitmaps, one bit an hour, so a century of a variable at a
station takes about 100 KB. They are small enough to send to every task, where the
cells of stored keys drop out without a shuffle. Only cells that the store lacks
are compared with each other, by an aggregate that keeps the first arrival of each
key before and after the shuffle: a page that is fetched over and over makes no
key heavy.

Jobs stage the cells of a run as a table first (lineage cut, survives lost
executors), then read back the few (variable, year) partitions they touch to prune
the store before the comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import cells as C
from aerolake.functions.timeparse import floor_hours_between
from aerolake.operators.ids import IdCounter
from aerolake.operators.params import ts
from aerolake.session import finished, run_folder, staged, temporary_tables
from aerolake.sources import pages as PG
from aerolake.sources import tables as TB
from aerolake.sources.store import VersionedTable, observation_store, partitions_of, year_of
from aerolake.sources.pages import EPOCH, HOURS_AT_ONCE
from aerolake.sources.tables import bounded_broadcast

KEY = ["variable", "fecha", "id_est"]
ARRIVAL = ["fetched_at", "page_id", "row_no", "col_no"]
INSERTED = "inserted"
DUPLICATE = "duplicate"
OUTCOMES = [INSERTED, DUPLICATE, "not_recorded", "bad_date", "bad_hour", "bad_value", "unknown_station",
            "unknown_variable"]

#: Hours in a word of a bitmap, and words in a bitmap (almost a year).
WORD, WORDS = 64, 128


def hour_number(fecha: Column) -> Column:
    """Whole hours since 1970, rounded down."""
    return floor_hours_between(ts(EPOCH), fecha)


def stored_hours(obs: DataFrame) -> DataFrame:
    """Bitmaps of the whole hours at which each series has a row: variable, id_est, block, hours (map of words)."""
    hour = hour_number(F.col("fecha"))
    whole = F.col("id_est").isNotNull() & (F.timestamp_add("HOUR", hour, ts(EPOCH)) == F.col("fecha"))
    bit = F.expr(f"shiftleft(1L, int(pmod(hour, {WORD})))")
    words = (obs.where(whole).select("variable", "id_est", hour.alias("hour"))
             .groupBy("variable", "id_est", F.floor(F.col("hour") / WORD).alias("word")).agg(F.bit_or(bit).alias("bits")))
    return words.groupBy("variable", "id_est", F.floor(F.col("word") / WORDS).alias("block")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.pmod("word", F.lit(WORDS)).alias("word"), "bits"))).alias("hours"))


def mark_stored(rows: DataFrame, obs: DataFrame) -> DataFrame:
    """The rows with `stored`: whether obs has their (variable, fecha, id_est). `fecha` of the rows is a whole hour or null."""
    hours = bounded_broadcast(staged(stored_hours(obs), "stored-hours"), max_rows=50_000)
    rows = rows.withColumn("_hour", hour_number(F.col("fecha"))).withColumn("block", F.floor(F.col("_hour") / (WORD * WORDS)))
    word = F.element_at("hours", F.pmod(F.floor(F.col("_hour") / WORD), F.lit(WORDS)))
    bit = F.getbit(word, F.pmod("_hour", F.lit(WORD)).cast("int"))
    found = rows.join(hours, ["variable", "id_est", "block"], "left")
    return found.withColumn("stored", F.coalesce(bit == 1, F.lit(False))).drop("_hour", "block", "hours")


def first_arrivals(cells: DataFrame, target: DataFrame | None, order: list[str] = ARRIVAL) -> DataFrame:
    """The cells to insert: of every key that the target store lacks, the first ok cell in the given order.

    Returns KEY, the columns of `order`, and val. Cells of whole pages can come packed, as `page_series` gives them, and then stay packed.
    """
    if "hours" in cells.columns:
        return first_series(cells, target)
    loadable = cells.where(F.col("outcome") == C.OK).select(*KEY, *order, "val")
    return first_per_key(mark_stored(loadable, target).where(~F.col("stored")), order)


#: Hours in a word of a block of stored hours; a block holds a whole number of words.
BLOCK_WORD = 60


def unpacked(series: DataFrame, *others: str) -> DataFrame:
    """The single cells of packed ones: KEY, ARRIVAL, val, and other columns of their series. `id`, if there is one, counts on from cell to cell."""
    hour = F.col("block").cast("long") * HOURS_AT_ONCE + F.get("hours", F.col("at"))
    ids = [(F.col("id") + F.col("at")).alias("id")] if "id" in series.columns else []
    cells = series.select("*", F.posexplode("rows").alias("at", "row_no"))
    return cells.select("variable", F.timestamp_add("HOUR", hour, ts(EPOCH)).alias("fecha"), "id_est", "fetched_at", "page_id", "row_no", "col_no",
                        F.get("vals", F.col("at")).alias("val"), *ids, *others)


def first_fetches(series: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Of every key that the target lacks, the first cell to arrive: KEY, ARRIVAL and val."""
    return unpacked(first_series(series, target))


def first_series(series: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Packed cells without those whose key the target has or an earlier fetch brought; `_row` numbers the cells that are left.

    Each task reads its series in the order of arrival, the stored hours first, and only keeps in mind which
    hours are taken: a month can be fetched any number of times. The cells stay packed, so few rows are handed on.
    """
    keys, packed = ["variable", "id_est", "block"], ["fetched_at", "page_id", "col_no", "rows", "hours", "vals"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, taken, before = None, np.zeros(HOURS_AT_ONCE, bool), 0
        for batch in batches:
            if not len(batch):
                continue
            column = dict(zip(batch.schema.names, batch.columns))
            new = np.arange(len(batch)) == 0
            for name in keys:
                codes = column[name].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
                new[1:] |= codes[1:] != codes[:-1]
            series_no = np.cumsum(new) - 1
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(column["hours"]).to_numpy())
            hour = column["hours"].flatten().to_numpy()
            none = len(row)
            first = np.full((series_no[-1] + 1) * HOURS_AT_ONCE, none)  # the first cell of each hour
            cell = series_no[row] * HOURS_AT_ONCE + hour
            first[cell[::-1]] = np.arange(none)[::-1]
            first = first.reshape(-1, HOURS_AT_ONCE)
            if last == [column[k][0].as_py() for k in keys]:
                first[0, taken] = none
            else:
                taken = np.zeros(HOURS_AT_ONCE, bool)
            taken = (first[-1] < none) | (taken if len(first) == 1 else False)
            last = [column[k][-1].as_py() for k in keys]
            fetched = column["page_id"].is_valid().to_numpy(False)
            found = np.zeros(none, bool)
            found[first[first < none]] = True
            found &= fetched[row]
            sizes = np.bincount(row[found], minlength=len(batch))
            some = np.flatnonzero(sizes)
            ends = np.append(0, np.cumsum(sizes[some]))
            # Stored hours have neither rows nor values: only fetched cells are counted there.
            of_fetch = pa.array(found[fetched[row]])
            cells = [column["rows"].flatten().filter(of_fetch), column["hours"].flatten().filter(pa.array(found)), column["vals"].flatten().filter(of_fetch)]
            yield pa.RecordBatch.from_arrays(
                [*(column[k].take(pa.array(some)) for k in [*keys, *packed[:3]]),
                 *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), c) for c in cells), pa.array(before + ends[:-1])], [*keys, *packed, "_row"])
            before += int(ends[-1])

    rows = series.select(*keys, *packed)
    if target is not None:
        number = hour_number(F.col("fecha"))
        whole = F.col("id_est").isNotNull() & (F.timestamp_add("HOUR", number, ts(EPOCH)) == F.col("fecha"))
        bits = F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")
        words = target.where(whole).select("variable", "id_est", F.floor(number / BLOCK_WORD).alias("word"), F.pmod(number, F.lit(BLOCK_WORD)).cast("int").alias("at"))
        words = words.groupBy("variable", "id_est", "word").agg(bits)
        per_block = HOURS_AT_ONCE // BLOCK_WORD
        start = F.pmod("word", F.lit(per_block)) * BLOCK_WORD
        taken = F.filter(F.sequence(F.lit(0), F.lit(BLOCK_WORD - 1)), lambda at: F.getbit("bits", at) == 1)
        stored = words.select("variable", "id_est", F.floor(F.col("word") / per_block).cast("int").alias("block"),
                              F.transform(taken, lambda at: (at + start).cast("smallint")).alias("hours"))
        rows = rows.unionByName(stored, allowMissingColumns=True)
    arrived = rows.repartition(*keys).sortWithinPartitions(*keys, "fetched_at", "page_id", F.get("rows", F.lit(0)), "col_no")
    chosen = arrived.mapInArrow(choose, "variable string, id_est string, block int, fetched_at timestamp_ntz, page_id long, col_no int, "
                                        "rows array<int>, hours array<smallint>, vals array<float>, _row long")
    # As `monotonically_increasing_id` does: the task in the upper bits.
    return chosen.withColumn("_row", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("_row"))


def partitions_of_series(series: DataFrame) -> list[tuple[str, int]]:
    """Partitions of the store that packed cells may lie in."""
    ends = F.array(F.col("block") * HOURS_AT_ONCE, (F.col("block") + 1) * HOURS_AT_ONCE - 1)
    blocks = series.select("variable", "block").distinct().select("variable", F.explode(ends).alias("hour"))
    return partitions_of(blocks.select("variable", F.timestamp_add("HOUR", F.col("hour"), ts(EPOCH)).alias("fecha")))


def first_per_key(cells: DataFrame, order: list[str]) -> DataFrame:
    """The first cell of every key: KEY, the columns of `order`, and val."""
    return cells.groupBy(*KEY).agg(F.min(F.struct(*order, "val")).alias("first")).select(*KEY, "first.*")


@dataclass
class LoadResult:
    cells: DataFrame  # every cell as it was read, 'ok' if it could be loaded
    inserted: DataFrame  # the cells appended to the store, with their ids
    position: list[str]  # columns that tell cells apart

    def added(self) -> DataFrame:
        return self.inserted.select("variable", "fecha", "id_est", "val")

    def outcomes(self) -> DataFrame:
        """Every cell with its final outcome: an ok cell was inserted or is a duplicate."""
        first = self.inserted.select(*self.position, F.lit(True).alias("_first"))
        ok = F.when(F.col("_first"), INSERTED).otherwise(DUPLICATE)
        outcome = F.when(F.col("outcome") == C.OK, ok).otherwise(F.col("outcome"))
        return self.cells.join(first, self.position, "left").withColumn("outcome", outcome).drop("_first")

    def tally(self, keys: list[str]) -> DataFrame:
        """Numbers of cells (n) by keys and outcome, where all that could be loaded are duplicates."""
        return self.cells.select(*keys, F.when(F.col("outcome") == C.OK, DUPLICATE).otherwise(F.col("outcome")).alias("outcome"), F.lit(1).alias("n"))

    def inserted_tally(self, keys: list[str]) -> DataFrame:
        """Numbers of inserted cells (n) by keys."""
        return self.inserted.select(*keys, F.lit(1).alias("n"))

    def counts(self, keys: list[str], names: list[str]) -> DataFrame:
        """One row per key group of cells; one count column per outcome (0 when absent) and total.

        Loadable cells count as duplicates, and each inserted one turns one of them into an insert: no join is needed."""
        turned = self.inserted_tally(keys).select(*keys, F.inline(F.array(F.struct(F.lit(INSERTED).alias("outcome"), F.col("n")),
                                                                          F.struct(F.lit(DUPLICATE).alias("outcome"), (-F.col("n")).alias("n")))))
        sums = [F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("n"))), F.lit(0)).cast("bigint").alias(o) for o in names]
        return self.tally(keys).unionByName(turned).groupBy(*keys).agg(*sums, F.sum("n").cast("bigint").alias("total"))


@dataclass
class PageLoadResult(LoadResult):
    """A load of whole pages: `cells` holds the rejected ones only, `series` those that could be loaded and `first` the inserted ones, both packed."""
    series: DataFrame
    first: DataFrame

    def inserted_tally(self, keys: list[str]) -> DataFrame:
        return self.first.select(*keys, F.size("rows").alias("n"))

    def tally(self, keys: list[str]) -> DataFrame:
        return super().tally(keys).unionByName(self.series.select(*keys, F.lit(DUPLICATE).alias("outcome"), F.size("rows").alias("n")))

    def outcomes(self) -> DataFrame:
        """Every cell with its final outcome: page_id, row_no, col_no, KEY and outcome.

        The inserted rows of a page's column are bitmaps, so they meet its packed cells.
        """
        column = ["page_id", "col_no"]
        bit = F.expr(f"shiftleft(1L, row_no % {WORD})")
        words = self.inserted.groupBy(*column, F.floor(F.col("row_no") / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
        first = words.groupBy(*column).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("first"))
        loaded = self.series.drop("fetched_at", "vals").join(first, column, "left")
        loaded = loaded.select("*", F.posexplode("rows").alias("at", "row_no")).withColumn("hour", F.get("hours", F.col("at")) + F.col("block") * HOURS_AT_ONCE)
        inserted = F.getbit(F.element_at("first", F.floor(F.col("row_no") / WORD).cast("int")), F.col("row_no") % WORD) == 1
        names = ["page_id", "row_no", "col_no", *KEY, "outcome"]
        return self.cells.select(*names).unionByName(loaded.withColumn("fecha", F.timestamp_add("HOUR", F.col("hour"), ts(EPOCH))).withColumn(
            "outcome", F.when(inserted, INSERTED).otherwise(DUPLICATE)).select(*names))


def load_cells(spark: SparkSession, cells: DataFrame, store: VersionedTable, root: str,
               quarantine: str | None = None, resume: bool = False, position: list[str] = ARRIVAL[1:],
               order: list[str] = ARRIVAL) -> LoadResult:
    """Stage cells, append those to insert with new ids, quarantine rejected ones.
    Rerunning with the same cells appends nothing.

    `root` is the folder of this load alone; a rerun replaces its cells and
    its quarantine. With `resume`, a load that was stopped keeps the cells that it has
    read and its decision: the result is that of one uninterrupted run, and rows that
    already reached the store are not appended again. Rejected cells go to the folder
    `quarantine`, by default one below `root`."""
    def decide(found: DataFrame) -> DataFrame:
        return first_arrivals(found, store.read(partitions_of(found.where(F.col("outcome") == C.OK))), order)

    found, _, _, inserted = _load(spark, cells, lambda found: found, decide, store, root, quarantine or f"{root}/quarantine", resume)
    return LoadResult(found, inserted, position)


def load_pages(spark: SparkSession, pages: DataFrame, stations: DataFrame, store: VersionedTable, root: str,
               quarantine: str | None = None, resume: bool = False) -> PageLoadResult:
    """Load every cell of some pages, as `load_cells` does. The pages are staged parsed, and their cells compared packed."""
    quarantine = quarantine or f"{root}/quarantine"

    def decide(found: DataFrame) -> DataFrame:
        series = PG.page_series(found, stations)
        blocks = found.where(F.col("variable").isNotNull()).select("variable", F.explode(F.array_distinct("series.block")).alias("block"))
        return first_arrivals(series, store.read(partitions_of_series(blocks)))

    found, cells, first, inserted = _load(spark, PG.packed_pages(pages), lambda found: PG.page_cells(found, stations), decide, store, root, quarantine, resume)
    rejected = spark.read.schema(cells.schema).parquet(quarantine)
    return PageLoadResult(rejected, inserted, ARRIVAL[1:], PG.page_series(found, stations), first)


def _load(spark: SparkSession, source: DataFrame, cells_of: Callable[[DataFrame], DataFrame], decide: Callable[[DataFrame], DataFrame],
          store: VersionedTable, root: str, quarantine: str, resume: bool) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Stage the source, append what `decide` chooses from it, quarantine its rejected cells.

    Returns the staged source, its cells, what was chosen as it was staged (perhaps packed), and the inserted cells.
    """
    with temporary_tables(spark):
        cells_path = f"{root}/cells"
        first_path = f"{cells_path}/_inserted"  # within the cells, so that new cells drop it
        resumed = resume and finished(spark, first_path)
        if not resumed and not (resume and finished(spark, cells_path)):
            source.write.mode("overwrite").parquet(cells_path)
        found = spark.read.schema(source.schema).parquet(cells_path)
        cells = cells_of(found)
        if not resumed:
            chosen = decide(found)
            numbered = chosen if "_row" in chosen.columns else chosen.withColumn("_row", F.monotonically_increasing_id())
            numbered.write.mode("overwrite").parquet(first_path)
        first = _with_ids(spark.read.parquet(first_path), store, f"{first_path}/_first_ids", root)
        packed = "hours" in first.columns
        inserted = unpacked(first) if packed else first
        if resumed:
            store.append(mark_stored(inserted, store.read(partitions_of(inserted))).where(~F.col("stored")))
        elif packed:
            # Packed cells are brought together and sorted by partition, which is far less work than for single ones.
            start = F.timestamp_add("HOUR", F.col("block").cast("long") * HOURS_AT_ONCE, ts(EPOCH))
            near = first.withColumn("year", year_of(start)).hint("rebalance", F.col("variable"), F.col("year"))
            store.append(unpacked(near.sortWithinPartitions("variable", "year", "id_est", "block"), "year"))
        else:
            store.append(inserted)
        cells.where(F.col("outcome") != C.OK).write.mode("overwrite").partitionBy("outcome").parquet(quarantine)
    return found, cells, first, inserted


def _with_ids(rows: DataFrame, store: VersionedTable, record: str, load: str) -> DataFrame:
    """Give every row an id of its variable; packed cells get the id of the first one, from which the others count on.

    `_row` numbers the cells of each task that wrote them.

    The tasks' rows follow each other in a block of ids, the same for all variables.
    The first ids are written to `record`, inside the written rows: a load that goes on finds its block there.
    """
    spark = rows.sparkSession
    # The row number has the task in its upper bits and the place within the task in the lower 33.
    task = F.shiftright("_row", 33).cast("int")
    last = F.col("_row") + F.size("hours") - 1 if "hours" in rows.columns else F.col("_row")
    tasks = rows.groupBy(task.alias("_task")).agg(F.min("_row").alias("first"), F.max(last).alias("last")).orderBy("_task").collect()
    starts, size = [], 0
    for number, first, last in tasks:
        starts.append((number, size - first))
        size += last - first + 1
    if not finished(spark, record):
        variables = [r.variable for r in rows.select("variable").distinct().collect()]
        first_ids = IdCounter(store).reserve(variables, size, load)
        spark.createDataFrame(list(first_ids.items()), "variable string, _first long").coalesce(1).write.mode("overwrite").parquet(record)
    numbered = rows.withColumn("_task", task).join(F.broadcast(spark.createDataFrame(starts, "_task int, _start long")), "_task")
    numbered = numbered.join(F.broadcast(spark.read.parquet(record)), "variable")
    return numbered.withColumn("id", F.col("_first") + F.col("_start") + F.col("_row")).drop("_task", "_start", "_first", "_row")


def all_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every saved page."""
    return PG.page_cells(TB.hourly_pages(spark, folder), TB.stations(spark, folder))


def _load_all(spark: SparkSession, folder: str, job: str, root: str | None = None) -> PageLoadResult:
    root = root or run_folder(spark, job)
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return load_pages(spark, TB.hourly_pages(spark, folder), TB.stations(spark, folder), store, f"{root}/loads/all")


def missing_from_store(spark: SparkSession, folder: str, variables: list[str] | None = None) -> DataFrame:
    """What a load of every saved page would add to the store: KEY and val. Nothing is added."""
    pages, obs = TB.hourly_pages(spark, folder), TB.measurements(spark, folder)
    if variables is not None:
        pages = pages.select("*", *PG.key_columns(F.col("url"))).where(F.col("variable").isin(variables)).select(*pages.columns)
        obs = obs.where(F.col("variable").isin(variables))
    series = PG.page_series(PG.packed_pages(pages), TB.stations(spark, folder))
    with temporary_tables(spark):
        return unpacked(staged(first_arrivals(series, obs), "missing-from-store", result=True)).select(*KEY, "val")


def known_measurements(spark: SparkSession, folder: str, variables: list[str]) -> DataFrame:
    """The store's rows of some variables, and those that a load of every saved page would add, without ids."""
    more = missing_from_store(spark, folder, variables).select(F.lit(None).cast("long").alias("id"), "fecha", "val", "id_est", "variable")
    return TB.measurements(spark, folder).where(F.col("variable").isin(variables)).unionByName(more)


# -- queries over one load of every saved page --------------------------------

def insert_if_absent_from(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows added to the store by loading every saved page once; `root` keeps the store."""
    return _load_all(spark, folder, "insert_if_absent", root).added()


def load_outcomes_from(spark: SparkSession, folder: str) -> DataFrame:
    res = _load_all(spark, folder, "load_outcomes")
    return res.outcomes()


def load_stats_from(spark: SparkSession, folder: str) -> DataFrame:
    res = _load_all(spark, folder, "load_stats")
    return res.counts(["variable"], OUTCOMES)


def late_arrivals_from(spark: SparkSession, folder: str) -> DataFrame:
    res = _load_all(spark, folder, "late_arrivals")
    return res.inserted.select("variable", "fecha", "id_est", "page_id",
                               floor_hours_between(F.col("fecha"), F.col("fetched_at")).alias("lateness_hours"))


# -- month and window jobs -------------------------------------------------

def pages_of_months(pages: DataFrame, months: DataFrame) -> DataFrame:
    """Pages whose URL keys name one of the (year, month) rows of `months`."""
    keyed = pages.select("*", *PG.key_columns(F.col("url")))
    sel = keyed.join(F.broadcast(months.select("year", "month").distinct()), ["year", "month"], "left_semi")
    return sel.select(*pages.columns)


def month_frame(spark: SparkSession, pairs: list[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame(pairs, "year int, month int")


def previous_month_of(now: datetime) -> tuple[int, int]:
    return (now.year - 1, 12) if now.month == 1 else (now.year, now.month - 1)


def monthly_page_load(spark: SparkSession, pages: DataFrame, stations: DataFrame, store: VersionedTable,
                      root: str, year: int, month: int) -> DataFrame:
    """Load one month of all variables; counts per registry variable with a page."""
    sel = pages_of_months(pages, month_frame(spark, [(year, month)]))
    res = load_pages(spark, sel, stations, store, root)
    names = [o for o in OUTCOMES if o != "unknown_variable"]
    counts = res.counts(["variable"], names).where(F.col("variable").isNotNull())
    have = PG.page_keys(sel).where(F.col("variable").isNotNull()).select("variable").distinct()
    j = have.join(counts, "variable", "left")
    return j.select("variable", *[F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias(o) for o in names],
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))


def latest_fetch(pages: DataFrame) -> datetime:
    """The landing zone's clock: the latest fetch time (one scalar)."""
    v = pages.agg(F.max("fetched_at")).first()[0]
    return v or datetime.now()


def monthly_page_load_from(spark: SparkSession, folder: str, year: int | None = None,
                           month: int | None = None, now: datetime | None = None,
                           root: str | None = None) -> DataFrame:
    """Default month: the month before `now` (default: the latest fetch).

    With `root` the store below it is kept, and later loads add to it."""
    pages = TB.hourly_pages(spark, folder)
    if year is None or month is None:
        year, month = previous_month_of(now or latest_fetch(pages))
    root = root or run_folder(spark, "monthly_page_load")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return monthly_page_load(spark, pages, TB.stations(spark, folder), store, f"{root}/loads/month-{year}-{month:02d}", year, month)


def window_months(now: datetime, hours: int) -> list[tuple[int, int, int]]:
    """(year, month, n_slots) of the closed hourly window now-hours .. now."""
    if hours < 1:
        raise ValueError("look-back must be at least 1 hour")
    out: dict[tuple[int, int], int] = {}
    for k in range(hours + 1):
        t = now - timedelta(hours=k)
        out[(t.year, t.month)] = out.get((t.year, t.month), 0) + 1
    return [(y, m, n) for (y, m), n in sorted(out.items())]


def hourly_window_load(spark: SparkSession, pages: DataFrame, stations: DataFrame, store: VersionedTable,
                       root: str, now: datetime, hours: int = 3) -> DataFrame:
    """Reload the closed window now-hours .. now from every touched month's pages."""
    months = month_frame(spark, [(y, m) for y, m, _ in window_months(now, hours)])
    sel = pages_of_months(pages, months)
    start = now - timedelta(hours=hours)
    cells = PG.page_cells(sel, stations).where(F.col("fecha").between(ts(start), ts(now)))
    return load_cells(spark, cells, store, root).added()


def hourly_window_load_from(spark: SparkSession, folder: str, now: datetime | None = None,
                            hours: int = 3, root: str | None = None) -> DataFrame:
    """Default `now`: the whole hour of the latest fetch. With `root` the store below it is kept."""
    pages = TB.hourly_pages(spark, folder)
    now = now or latest_fetch(pages).replace(minute=0, second=0, microsecond=0)
    root = root or run_folder(spark, "hourly_window_load")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return hourly_window_load(spark, pages, TB.stations(spark, folder), store,
                              f"{root}/loads/window-{now:%Y%m%d%H}-{hours}", now, hours)


#: A month that a back-fill has finished: its latest fetch at that time, and its counts.
_FINISHED = ("year int, month int, fetched_at timestamp_ntz, "
             "counts array<struct<variable: string, inserted: bigint, duplicate: bigint, rejected: bigint>>")


def finished_months(spark: SparkSession, root: str) -> DataFrame:
    """The record of back-filled months; a month that was fetched again later may have several rows."""
    try:
        return spark.read.schema(_FINISHED).parquet(f"{root}/finished_months")
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], _FINISHED)


def year_backfill(spark: SparkSession, pages: DataFrame, stations: DataFrame, store: VersionedTable,
                  root: str, from_year: int = 2010, to_year: int = 2026) -> DataFrame:
    """Back-fill every month of the range that is not finished yet, in one global arrival order.

    The months done are added to the record `<root>/finished_months`. A later run skips them,
    whatever its range, until one of their pages is fetched again. A run is named by its range and
    the latest fetch: stopped and started again with the same `root`, it keeps the cells
    and the decision that it had. Returns the counts of each month of the range when it was last loaded.
    """
    grid = month_frame(spark, [(y, m) for y in range(from_year, to_year + 1) for m in range(1, 13)])
    month = ["year", "month"]
    fetched = pages.select(*PG.key_columns(F.col("url")), "fetched_at").join(F.broadcast(grid), month, "left_semi").groupBy(*month).agg(
        F.max("fetched_at").alias("fetched_at"))
    unfinished = fetched.join(finished_months(spark, root), [*month, "fetched_at"], "left_anti").collect()  # at most the months of the range
    if unfinished:
        sel = pages_of_months(pages, month_frame(spark, [(r.year, r.month) for r in unfinished]))
        run = f"{root}/loads/years-{from_year}-{to_year}-{latest_fetch(pages):%Y%m%d%H%M%S%f}"
        res = load_pages(spark, sel, stations, store, run, resume=True)
        rejected = F.col("total") - F.col("inserted") - F.col("duplicate")
        per_page = res.counts(["page_id"], [INSERTED, DUPLICATE]).withColumn("rejected", rejected)
        pk = PG.page_keys(sel).where("valid").select("page_id", *month, "variable")
        names = ["inserted", "duplicate", "rejected"]
        counts = pk.join(per_page, "page_id", "left").groupBy(*month, "variable").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])
        counts = counts.groupBy(*month).agg(F.collect_list(F.struct("variable", *names)).alias("counts"))  # a row for each variable
        done = spark.createDataFrame(unfinished, fetched.schema).join(counts, month, "left")
        done.select(*month, "fetched_at", "counts").coalesce(1).write.mode("append").parquet(f"{root}/finished_months")
    last = finished_months(spark, root).join(F.broadcast(grid), month, "left_semi").groupBy(*month).agg(F.max_by("counts", "fetched_at").alias("counts"))
    return last.select(*month, F.inline("counts"))


def year_backfill_from(spark: SparkSession, folder: str, from_year: int = 2010, to_year: int = 2026,
                       root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "year_backfill")
    store = observation_store(spark, f"{root}/measurements", base=TB.measurements(spark, folder))
    return year_backfill(spark, TB.hourly_pages(spark, folder), TB.stations(spark, folder), store, root,
                         from_year, to_year)


# -- planning helpers over the landing zone -----------------------------------

def pages_per_month(pages: DataFrame) -> DataFrame:
    return PG.page_keys(pages).where("valid").groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_pages"))


def touched_months(pages: DataFrame, now: datetime, hours: int = 3) -> DataFrame:
    spark = pages.sparkSession
    slots = spark.createDataFrame(window_months(now, hours), "year int, month int, n_slots int")
    j = slots.join(pages_per_month(pages), ["year", "month"], "left")
    return j.select("year", "month", "n_slots", F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages")) \
        .orderBy("year", "month")


def touched_months_from(spark: SparkSession, folder: str, now: datetime = datetime(2026, 1, 1, 1),
                        hours: int = 3) -> DataFrame:
    return touched_months(TB.hourly_pages(spark, folder), now, hours)


def month_grid(pages: DataFrame, from_year: int = 2010, to_year: int = 2026) -> DataFrame:
    spark = pages.sparkSession
    years = spark.range(from_year, to_year + 1).select(F.col("id").cast("int").alias("year"))
    grid = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    j = grid.join(pages_per_month(pages), ["year", "month"], "left")
    return j.select("year", "month", F.make_timestamp_ntz("year", "month", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
                    .alias("month_start"), F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages")) \
        .orderBy("year", "month")


def month_grid_from(spark: SparkSession, folder: str, from_year: int = 2010, to_year: int = 2026) -> DataFrame:
    return month_grid(TB.hourly_pages(spark, folder), from_year, to_year)


def previous_month(pages: DataFrame) -> DataFrame:
    prev = F.add_months(F.trunc(F.to_date("fetched_at"), "MM"), -1)
    return pages.select("page_id", F.year(prev).alias("prev_year"), F.month(prev).alias("prev_month"),
                        prev.alias("prev_start"))


def previous_month_from(spark: SparkSession, folder: str) -> DataFrame:
    return previous_month(TB.hourly_pages(spark, folder))


def fetched_hours(cells: DataFrame) -> DataFrame:
    """Cells packed for a shuffle: a row for each page, series and block of HOURS_AT_ONCE hours.

    Columns: variable, id_est, block, fetched_at, page_id, and for each cell its hour within the block,
    whether it was not recorded, and the value if it has one. `fecha` of the cells is a whole hour.
    """
    keys, packed = ["variable", "id_est", "block", "fetched_at", "page_id"], ["hours", "empty", "vals"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            block, hours = np.divmod(columns["hours"].to_numpy(), HOURS_AT_ONCE)
            columns |= {"block": pa.array(block.astype(np.int32)), "hours": pa.array(hours.astype(np.int16))}
            new = np.arange(len(batch)) == 0
            for name in keys:
                codes = columns[name].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
                new[1:] |= codes[1:] != codes[:-1]
            starts = np.flatnonzero(new)
            ends = pa.array(np.append(starts, len(batch)), pa.int32())
            yield pa.RecordBatch.from_arrays([*(columns[k].take(pa.array(starts)) for k in keys),
                                              *(pa.ListArray.from_arrays(ends, columns[c]) for c in packed)], [*keys, *packed])

    c = cells.where(F.col("variable").isNotNull() & F.col("fecha").isNotNull()).select(
        "variable", "id_est", "fetched_at", "page_id", hour_number(F.col("fecha")).alias("hours"), (F.col("outcome") == C.NOT_RECORDED).alias("empty"),
        F.when(F.col("outcome") == C.OK, F.col("val")).alias("vals"))
    return c.mapInArrow(pack, "variable string, id_est string, block int, fetched_at timestamp_ntz, page_id long, "
                              "hours array<short>, empty array<boolean>, vals array<float>")


def refetch_revisions(cells: DataFrame) -> DataFrame:
    """How repeated fetches of a month changed each (variable, fecha, station).

    The cells travel once, packed by page and series. Then all fetches of some hours of a series are
    compared together, in the order of their arrival.
    """
    names = ["variable", "fecha", "id_est", "n_fetches", "first_value_at", "n_not_recorded_before", "n_values"]

    def compare(key: tuple, fetches: pa.Table) -> pa.Table:
        variable, id_est, block = key
        fetches = fetches.sort_by([("fetched_at", "ascending"), ("page_id", "ascending")]).combine_chunks()
        page_id, fetched_at = fetches["page_id"].to_numpy(), fetches["fetched_at"].cast(pa.int64()).to_numpy()
        page = np.repeat(np.cumsum(np.diff(page_id, prepend=page_id[:1]) != 0), pc.list_value_length(fetches["hours"]).to_numpy())
        hours, empty, vals = (pc.list_flatten(fetches[c]) for c in ("hours", "empty", "vals"))
        at = np.argsort(hours.to_numpy(), kind="stable")  # by hour, then by arrival
        hour, page, empty = hours.to_numpy()[at], page[at], empty.to_numpy()[at]
        valued = vals.is_valid().to_numpy()[at]
        bits = (pc.fill_null(vals, 0).to_numpy()[at] + np.float32(0)).view(np.int32)  # equal for equal values, also for -0 and NaN

        new_hour = np.diff(hour, prepend=-1) != 0
        fetch = np.flatnonzero(new_hour | (np.diff(page, prepend=-1) != 0))  # the first cell of each page and hour
        first = np.flatnonzero(new_hour[fetch])  # the first fetch of each hour
        n_fetches = np.diff(first, append=len(fetch))
        never = page.max() + 1
        first_page = np.minimum.reduceat(np.where(valued, page, never), fetch[first])
        before = np.logical_or.reduceat(empty, fetch) & (page[fetch] < np.repeat(first_page, n_fetches))

        number = (np.cumsum(new_hour) - 1)[valued]
        distinct = np.unique(number.astype(np.int64) << 32 | bits[valued].view(np.uint32))
        n_values = np.bincount(distinct >> 32, minlength=len(first))
        arrived = np.append(fetched_at[np.flatnonzero(np.diff(page_id, prepend=page_id[0] - 1) != 0)], 0)[first_page]
        again = n_fetches >= 2
        n = int(again.sum())
        time = pa.timestamp("us")
        fecha = (hour[fetch[first]].astype(np.int64) + block.as_py() * HOURS_AT_ONCE) * 3_600_000_000
        return pa.table([pa.array([variable.as_py()] * n, pa.string()), pa.array(fecha[again]).cast(time), pa.array([id_est.as_py()] * n, pa.string()),
                         pa.array(n_fetches[again].astype(np.int64)), pa.array(arrived[again], mask=(first_page == never)[again]).cast(time),
                         pa.array(np.add.reduceat(before.astype(np.int64), first)[again]), pa.array(n_values[again].astype(np.int64))], names)

    return fetched_hours(cells).groupBy("variable", "id_est", "block").applyInArrow(
        compare, "variable string, fecha timestamp_ntz, id_est string, n_fetches long, first_value_at timestamp_ntz, n_not_recorded_before long, n_values long")


def refetch_revisions_from(spark: SparkSession, folder: str) -> DataFrame:
    return refetch_revisions(all_cells(spark, folder))
