"""Which labelled documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """One document in five is never learned from, nor is any without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(True))


def sample_per_class(labelled: DataFrame, label: str, counts: dict, per_class: int) -> DataFrame:
    """About per_class ids of each label in `counts`, the same on every run: doc_id, label.

    `labelled` holds ids and labels, `counts` the rows that may be learned from per
    label. A row is drawn by the hash of its id, so nothing is shuffled. The result
    is small however many rows there are, and marked for broadcasting.
    """
    below = F.when(F.col(label).isNull(), 0)
    for value, count in counts.items():  # one flat expression, however many labels there are
        below = below.when(F.col(label) == value, int(1_000_000 * min(1.0, per_class / count)))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < below.otherwise(0)
    return F.broadcast(labelled.where(~held_out() & drawn).select("doc_id", label).dropDuplicates(["doc_id"]))
