"""Drops lines that repeat across documents.

Every line's key is hashed (128 bits). The hashes are range-partitioned and
sorted by hash, document and position, and each task streams through its range:
the first document of a hash keeps its lines, later ones lose them. As the range
bounds also cut between documents, a line that a third of all documents share is
spread over many tasks; what two ranges share of one hash is settled afterwards
from a row or so per range. The result is a compressed bitmap per document that
says which lines stay, so text moves only once, to meet its bitmap.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import staged

BLANK = b" \t\n\v\f\r"
#: Documents without an id come after all others.
LAST = 2**63 - 1


def line_key(line: bytes) -> bytes:
    """The line without outer white space, A-Z in lower case."""
    return line.strip(BLANK).lower()


def _identified(docs: DataFrame) -> DataFrame:
    """Rows that share doc and text_key are equal in id and text, so they share a bitmap."""
    return docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(LAST)).alias("doc"),
                       F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def _hashed_lines(min_chars: int):
    def hashed(batches):
        for batch in batches:
            rows, keys, at = [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for k, line in enumerate(text.split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
                        rows.append(i)
                        keys.append(xxhash.xxh3_128_digest(key))
                        at.append(k)
            halves = np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc").take(rows), batch.column("text_key").take(rows), pa.array(at, pa.int32())],
                ["high", "low", "doc", "text_key", "line"])
    return hashed


def _repeats_in_range(batches):
    """Stream one sorted range. Rows with `open` unset are lines to drop. Open rows
    belong to a hash that another range may share: the lines of its first document
    here, and, with line -1, the first document of the last hash."""
    start = group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("high", "low", "doc"))
        new = np.ones(len(doc), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        if group and group[:2] == (high[0], low[0]):
            new[0] = False
        begins = np.flatnonzero(new)
        first = np.concatenate([[group[2]] if group else [doc[0]], doc[begins]])[np.cumsum(new)]
        group = (high[-1], low[-1], first[-1])
        start = start or (high[0], low[0])
        is_open = (high == start[0]) & (low == start[1]) & (doc == first)
        take = np.flatnonzero(is_open | (doc != first))
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(take)) for c in ("high", "low", "doc", "text_key", "line")), pa.array(is_open[take])],
                                         ["high", "low", "doc", "text_key", "line", "open"])
    if group:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*group, 0, -1, True), (pa.int64(),) * 4 + (pa.int32(), pa.bool_()), strict=True)],
                                         ["high", "low", "doc", "text_key", "line", "open"])


def _bitmap(lines: pa.Array) -> pa.Array:
    out = []
    for dropped in lines.to_pylist():
        keep = np.ones(max(dropped) // 8 * 8 + 8, bool)
        keep[dropped] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """A bitmap for each document that loses lines: doc, text_key, keep.

    `keep` is zlib-compressed, one bit per line, 0 for a line to drop; lines past
    its end stay. A line is dropped if its key has at least `min_chars` characters
    and a document with a smaller id holds it too.
    """
    columns = ["high", "low", "doc", "text_key", "line"]
    lines = (_identified(docs).select("doc", "text_key", "text")
             .mapInArrow(_hashed_lines(min_chars), "high long, low long, doc long, text_key long, line int"))
    found = staged(lines.repartitionByRange(*columns).sortWithinPartitions(*columns)
                   .mapInArrow(_repeats_in_range, "high long, low long, doc long, text_key long, line int, open boolean"), "repeated-lines")
    shared = found.where("open")
    first = shared.groupBy("high", "low").agg(F.min("doc").alias("first"))
    later = shared.where("line >= 0").join(first, ["high", "low"]).where("doc > first")
    dropped = found.where("not open").select("doc", "text_key", "line").unionByName(later.select("doc", "text_key", "line"))
    return (dropped.groupBy("doc", "text_key").agg(F.collect_set("line").alias("lines"))
            .select("doc", "text_key", F.arrow_udf(_bitmap, "binary")("lines").alias("keep")))


def _kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    texts, n_lines, n_dropped = [], [], []
    for whole, packed in zip(text.to_pylist(), keep.to_pylist(), strict=True):
        n, dropped = whole.count("\n") + 1, 0
        if packed:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:n]
            dropped = int(len(bits) - bits.sum())
            gone = set(np.flatnonzero(bits == 0).tolist())
            whole = "\n".join(x for i, x in enumerate(whole.split("\n")) if i not in gone)
        texts.append(whole)
        n_lines.append(n)
        n_dropped.append(dropped)
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every input row without the lines that a smaller doc_id holds too.

    Returns `row` (all columns of docs, the text shortened) and `lines` (text,
    n_lines before dropping, n_dropped). A null or empty text is one empty line;
    a null text stays null in `row`. Rows without a doc_id count as one last
    document, as do rows that repeat a doc_id. Short lines always stay.
    """
    out = (_identified(docs).join(keep_bitmaps(docs, min_chars), ["doc", "text_key"], "left")
           .select("row", F.arrow_udf(_kept_lines, "text string, n_lines long, n_dropped long")("text", "keep").alias("lines")))
    text = F.when(F.col("row.text").isNotNull(), F.col("lines.text"))
    return out.select(F.col("row").withField("text", text).alias("row"), "lines")


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of lines, of dropped lines, and a digest of the lines that stay."""
    out = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("row.doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
