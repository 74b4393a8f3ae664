"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, directly or
through others. Equal fingerprints collapse first, so a group of copies is one
row from there on.

The links are found by a self-join of the binary trie of fingerprints: pairs of
trie nodes are walked down together, the bits in which they differ add up, and
a pair is dropped as soon as they exceed the budget. To share the work, the
fingerprint is cut into `max_bits + 1` blocks. Two fingerprints within the
budget agree in one block at least, so the trie is built once with each block
as its top, and each subtree below a block value is walked by one task. A
subtree with too many fingerprints is cut further, into pairs of its branches.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.session import staged

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
ONES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, words: int = 3) -> int:
    """64 bits; each is set if it is set in over half the hashes of the text's shingles."""
    tokens = WORD.findall(text.lower())
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    # Eight counters sit in the eight bytes of a word, so up to 255 hashes add up at once.
    rows = -(-len(hashes) // 255)
    blocks = np.zeros(rows * 255, np.uint64)
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(255, rows)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = ((blocks >> np.uint64(bit)) & ONES).sum(axis=0, dtype=np.uint64)
        counts[:, bit] = sums.view(np.uint8).reshape(rows, 8).sum(axis=0, dtype=np.int64)
    bits = (counts.ravel() * 2 > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _fingerprint_of(text: str, words: int) -> Column:
    def hashed(text: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", words) for t in text.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))
    return F.arrow_udf(hashed, "long")(text)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long) of every row; a null text counts as an empty one."""
    return docs.select("doc_id", _fingerprint_of("text", words).alias("fingerprint"))


#: Pairs of trie nodes that are walked down together.
PAIRS = 100_000


def linked_in_subtrees(group: np.ndarray, side: np.ndarray, value: np.ndarray, top: int, max_bits: int) -> np.ndarray:
    """Walk pairs of nodes of many subtrees at once; the smallest linked position for each value.

    The rows are sorted by group, side and value; all values of a group share
    their `top` highest bits. A group with two sides is a pair of branches, whose
    values are compared across only.
    """
    root = np.arange(len(value))
    if not len(value):
        return root
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    ends = np.append(starts[1:], len(group))
    seconds = np.add.reduceat(side, starts)
    # A node is a run [lo, hi) of the sorted values; a pair has two runs and the number of bits in which they differ.
    whole = np.stack([starts, ends, starts, ends, 0 * starts])[:, (seconds == 0) & (ends - starts > 1)]
    across = np.stack([starts, ends - seconds, ends - seconds, ends, 0 * starts])[:, (seconds > 0) & (seconds < ends - starts)]
    waiting = [(top, np.concatenate([whole, across], axis=1))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        depth, pairs = waiting.pop()
        if depth == 64:
            root = _forest(pairs[0], pairs[2], root)
        elif pairs.shape[1] > PAIRS:
            waiting += [(depth, pairs[:, k:k + PAIRS // 2]) for k in range(0, pairs.shape[1], PAIRS // 2)]
        elif pairs.shape[1]:
            if depth not in ones:
                ones[depth] = np.concatenate([[0], np.cumsum((value >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
            a_lo, a_hi, b_lo, b_hi, differ = pairs
            a_cut, b_cut = (hi - (ones[depth][hi] - ones[depth][lo]) for lo, hi in ((a_lo, a_hi), (b_lo, b_hi)))
            below = np.concatenate([np.stack(x) for x in (
                (a_lo, a_cut, b_lo, b_cut, differ), (a_cut, a_hi, b_cut, b_hi, differ), (a_lo, a_cut, b_cut, b_hi, differ + 1),
                (a_cut, np.where(a_lo == b_lo, a_cut, a_hi), b_lo, b_cut, differ + 1))], axis=1)
            alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
            alive &= (below[0] != below[2]) | (below[1] - below[0] > 1)  # a single value has no pair with itself
            waiting.append((depth + 1, below[:, alive]))
    return root


def _forest(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """`root`, the smallest position that each position reaches, after the links a-b."""
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], least)
        np.minimum.at(after, root[b], least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _blocks(max_bits: int) -> tuple[list[int], int]:
    """First bit of each block of the fingerprint, and the width that all blocks have at least."""
    return [64 * i // (max_bits + 1) for i in range(max_bits + 1)], 64 // (max_bits + 1)


def _turned(column, by: int):
    """The fingerprint with its first `by` bits moved to the end."""
    return F.shiftleft(column, by).bitwiseOR(F.shiftrightunsigned(column, 64 - by)) if by else column


def _subtrees(found: DataFrame, max_bits: int, subtree: int) -> DataFrame:
    """Each fingerprint in every subtree, or pair of branches, that it is walked in: subtree, side, first, value.

    A subtree of over `subtree` fingerprints is cut at its next four bits into its
    branches and the pairs of branches that are still within the budget, and those
    again, at most three times; the walk itself takes any size.
    """
    firsts, width = _blocks(max_bits)
    tops = F.array(*[F.struct(F.lit(first).alias("first"), _turned(F.col("fingerprint"), first).alias("value")) for first in firsts])
    name = F.format_string("%d/%x:", "first", F.shiftrightunsigned("value", 64 - width))
    columns = ["subtree", "side", "first", "value"]
    rows = found.select(F.inline(tops)).select(name.alias("subtree"), F.lit(0).alias("side"), "first", "value", F.lit(0).alias("differ"))
    small = []
    for depth in range(3):
        large = staged(rows.groupBy("subtree").count().where(F.col("count") > subtree).select("subtree"), "large-subtrees")
        if not large.limit(1).count():
            break
        small.append(rows.join(large, "subtree", "left_anti").select(*columns))
        own = F.shiftrightunsigned(F.shiftleft("value", width + 4 * depth), 60).cast("int")
        cut = (rows.join(large, "subtree", "left_semi").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(15))))
               .withColumn("apart", F.bit_count(F.col("own").bitwiseXOR(F.col("other")))).where(F.col("apart") + F.col("differ") <= max_bits))
        side = F.when(F.col("differ") == 0, (F.col("own") > F.col("other")).cast("int")).otherwise(F.col("side"))
        mine, theirs = F.when(side == 0, F.col("own")).otherwise(F.col("other")), F.when(side == 0, F.col("other")).otherwise(F.col("own"))
        rows = staged(cut.select(F.format_string("%s%x%x", "subtree", mine, theirs).alias("subtree"), side.alias("side"), "first", "value",
                                 (F.col("apart") + F.col("differ")).alias("differ")), "subtrees")
    rows = rows.select(*columns)
    for part in small:
        rows = rows.unionByName(part)
    return rows


def link_fingerprints(found: DataFrame, max_bits: int = 2, subtree: int = 20_000) -> DataFrame:
    """Links between distinct fingerprints within max_bits of each other: a, b.

    `found` holds distinct fingerprints. The links suffice to reach every
    fingerprint of a cluster from every other, and are no more than six a fingerprint
    unless a subtree has over `subtree` of them and is shared among tasks.
    """
    width = _blocks(max_bits)[1]

    def links(rows: pa.Table) -> pa.RecordBatch:
        names = rows.column("subtree").combine_chunks()
        value = rows.column("value").to_numpy().view(np.uint64)
        change = np.asarray(pc.not_equal(names[1:], names[:-1])) if len(names) > 1 else []
        group = np.concatenate([[0], np.cumsum(change, dtype=np.int64)])
        root = linked_in_subtrees(group, rows.column("side").to_numpy(), value, width, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        by = rows.column("first").to_numpy().astype(np.uint64)
        plain = np.where(by == 0, value, (value >> by) | (value << ((np.uint64(64) - by) & np.uint64(63)))).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(plain[root[linked]]), pa.array(plain[linked])], ["a", "b"])

    def walk(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            names = rows.column("subtree")
            last = pc.index(names, names[-1]).as_py() if len(names) else 0
            if last:
                yield links(rows.slice(0, last))
            held = rows.slice(last)
        if held:
            yield links(held)

    rows = _subtrees(found, max_bits, subtree)
    return rows.repartition("subtree").sortWithinPartitions("subtree", "side", "value").mapInArrow(walk, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 2, subtree: int = 20_000) -> DataFrame:
    """Every row's fingerprint and group: doc_id, fingerprint, component_id, least_fingerprint.

    component_id is the smallest doc_id of the group, or null if no row in it has
    one. Groups without a doc_id, or that share one, still differ in
    least_fingerprint, the smallest in the group. Null and empty texts have
    fingerprint 0 and are linked like any other.
    """
    marked = staged(fingerprints(docs, words), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits, subtree))
    linked = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = linked.groupBy("component").agg(F.min("least_id").alias("group_id"))
    named = distinct.join(linked.join(least, "component").select("fingerprint", "component", "group_id"), "fingerprint", "left")
    named = named.select("fingerprint", F.when(F.col("component").isNull(), F.col("least_id")).otherwise(F.col("group_id")).alias("component_id"),
                         F.coalesce("component", "fingerprint").alias("least_fingerprint"))
    named = staged(named, "named-fingerprints")  # so that the next join is alone in its stage and can split large groups of copies
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "least_fingerprint")


def keep_one_of_each_group(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of docs without near duplicates: the smallest doc_id of each group stays.

    Of a group without any doc_id, or with several rows of the smallest, one row
    stays. Rows that share a doc_id, or have none, are told apart by their fingerprints.
    """
    groups = staged(near_duplicate_groups(docs, words, max_bits), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")).alias("first")
    stay = staged(groups.groupBy("least_fingerprint").agg(first).select("first.doc_id", "first.fingerprint"), "stay")
    repeated = staged(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = docs.join(stay.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select("doc_id"), "doc_id", "left_semi")
    unclear = docs.join(repeated, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    whole = unclear.select("doc_id", "text", F.struct("*").alias("whole"))
    marked = whole.select("doc_id", _fingerprint_of("text", words).alias("fingerprint"), "whole").dropDuplicates(["doc_id", "fingerprint"])
    same = marked["doc_id"].eqNullSafe(stay["doc_id"]) & (marked["fingerprint"] == stay["fingerprint"])
    return once.unionByName(marked.join(stay, same, "left_semi").select("whole.*"))


def group_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and the smallest doc_id of its group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
