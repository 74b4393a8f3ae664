"""The place of every row in one order over a whole table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import staged


def with_positions(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """The rows, and their number from 0 in the given order.

    Ranges of the order are sorted by one task each, so `order` should tell rows
    apart that a hot value shares. Only the number of rows of each range comes to
    the driver. The result is a written table: its numbers never change.
    """
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()), name)
    # The id holds the number of the task in its upper bits and that of the row within the task in the lower 33.
    task = F.shiftright(name, 33).cast("int")
    sizes = dict(placed.groupBy(task.alias("task")).count().collect())
    counts = [sizes.get(k, 0) for k in range(max(sizes, default=0) + 1)]
    before = F.array(*[F.lit(n).cast("long") for n in accumulate(counts[:-1], initial=0)])
    return placed.withColumn(name, F.get(before, task) + F.col(name).bitwiseAND(F.lit(2**33 - 1)))
