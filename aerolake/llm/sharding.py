"""Shards whose files can be skipped by any of several columns.

Each column is quantised into cells that hold about the same number of rows. The
cells of a row are its coordinates in a cube, and its index on the Hilbert curve
through that cube decides its place: rows that follow each other on the curve are
near each other in every column. The order is cut into runs of equal length, one
for each shard. A shard thus spans a small range of each column, and a reader
that filters by any of them skips most files from their minima and maxima.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.positions import with_positions
from aerolake.session import staged


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index on the Hilbert curve of each row of `cells`, whose columns are coordinates below 2**bits.

    The coordinates are turned into the transposed index bit by bit (Skilling,
    "Programming the Hilbert curve", 2004), then their bits are interleaved.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            flip = (x[i] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | x[i] >> bit & 1
    return index


def cell_bounds(rows: DataFrame, column: str, bits: int) -> list:
    """At most 2**bits - 1 values that cut the column into cells with about equally many rows.

    Counted over all rows. Equal values meet before the shuffle, and no more than the bounds come to the driver.
    """
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = values.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    ranged = staged(ranged, "values")
    parts = ranged.groupBy("part").agg(F.sum("n").alias("rows"))  # one row for each task
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    until = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    cell = lambda rank: F.floor(rank * (1 << bits) / F.col("total"))
    cut = ranged.join(F.broadcast(parts), "part").withColumn("until", until).where(cell(F.col("until")) > cell(F.col("until") - F.col("n")))
    return sorted(r.value for r in cut.where("until < total").select("value").collect())


def _cell(column: str, bounds: list) -> Column:
    """How many bounds lie below the value; a null lies in the first cell."""
    below = [(F.col(column) > F.lit(b)).cast("int") for b in bounds]
    return F.coalesce(sum(below, F.lit(0)), F.lit(0)).cast("int")


def _index(cells: list[Column], bits: int) -> Column:
    def along(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1), bits))
    return F.arrow_udf(along, "long")(*cells)


def assign_shards(rows: DataFrame, columns: list[str], shards: int, bits: int = 4) -> DataFrame:
    """The rows with shard, from 0, and slot, their place in the shard, from 0.

    Shards differ by one row at most; with fewer rows than shards, some stay
    empty. Nulls count as the lowest value. Rows with the same curve index are
    ordered by a hash of all their columns, so a cell that holds many rows is
    shared among tasks and shards; rows that are equal in every column are
    interchangeable. Any other column is kept, but for its own `shard` and `slot`.
    """
    if len(columns) * bits > 62:
        raise ValueError("the curve index must fit into 62 bits")
    rows = rows.drop("shard", "slot")
    index = _index([_cell(c, cell_bounds(rows, c, bits)) for c in columns], bits)
    keyed = rows.select(F.struct("*").alias("row"), index.alias("index"), F.xxhash64("*").alias("tie"))
    placed = with_positions(keyed, [F.col("index"), F.col("tie")])
    total = placed.count()
    # Whole numbers only: shard s begins at row ceil(s * total / shards).
    placed = placed.select("row", "position", F.expr(f"int(position * {shards} div {max(total, 1)})").alias("shard"))
    slot = F.col("position") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", slot.cast("long").alias("slot"))


def write_shards(rows: DataFrame, columns: list[str], shards: int, path: str, bits: int = 4) -> DataFrame:
    """Write each shard as a folder `shard=N` of Parquet files sorted along the curve; returns the written table."""
    assigned = assign_shards(rows, columns, shards, bits)
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards that can be skipped by language, source and length.

    size is the number of bytes of the text and one more; a null text has none.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(facts, ["lang", "source", "n_chars"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
