"""Removes passages that occur more than once, found with suffix arrays.

Every byte covered by a string of `length` bytes that also starts anywhere else is
removed. To share the work, each such string is known by an anchor: the 32 bytes in
it whose hash is smallest, which are the same wherever the string occurs. Shorter
strings have anchors too, and a string can only repeat if the anchors of all shorter
ones in it do: text without such strings stays where it is. The rest travels, as one
text for the strings in a row that share an anchor, to the task of the anchor's hash,
where all occurrences of a repeated string meet.

A task builds the suffix array of those texts by induced sorting: suffixes are
classified as smaller or larger than the next one, the leftmost smaller ones are
sorted, and all others follow from them bucket by bucket. Neighbours in the array
that share `length` bytes are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import staged

GRAM = 32
BASE = 0x9E3779B97F4A7C15
#: Bytes of the shorter strings whose anchors are counted.
SHORT = 112
#: log2 of the bits that say which anchors may repeat.
FILTER_BITS = 27
#: Bytes of text around anchors that share a suffix array.
SHARD = 1_000_000


def _powers(n: int, base: int = BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(found: np.ndarray) -> np.ndarray:
    found = (found ^ found >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(29)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, put together from halves."""
    found, size = text.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        found = found[:-size] * np.uint64(pow(BASE, size, 2**64)) + found[size:]
        size *= 2
    return _mixed(found)


def _hashes(text: np.ndarray, sizes: np.ndarray | int, at: np.ndarray) -> np.ndarray:
    """A hash of `sizes` bytes from each position in `at` on."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(len(text)), dtype=np.uint64, out=sums[1:])
    return _mixed((sums[at + sizes] - sums[at]) * _powers(len(text) + 1, pow(BASE, -1, 2**64))[at])


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """pick (minimum or maximum) over every window of the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of `length` bytes in the text.

    Strings in a row with the same least hash stay together, so a text that repeats a
    word for long has one anchor there. Returns the hashes, start and end of the
    strings of each anchor, and whether the anchor's bytes come several times in them.
    """
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes, width = _gram_hashes(text), length - GRAM + 1
    least = _sliding(np.minimum, hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
    found = hashes[at]
    run = np.cumsum(np.append(False, found[1:] != found[:-1]))
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.append(0, change)
    return least[first], first, np.append(change, len(least)) - 1 + length, np.bincount(run) > 1


def candidates(text: np.ndarray, length: int, may_repeat) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As anchors(), but without the strings in which the anchor of a shorter string occurs once only.

    may_repeat says which of some hashes may occur several times. What is left of an anchor's strings can fall into parts.
    """
    hashes, first, end, several = anchors(text, length)
    if not len(hashes):
        return hashes, first, end, several
    short = min(SHORT, length)
    least, begin, after, _ = anchors(text, short)
    single = np.append(0, np.cumsum(np.repeat(~may_repeat(least), after - short + 1 - begin)))
    starts = np.arange(len(text) - length + 1)
    alive = single[starts + length - short + 1] == single[starts]
    own = np.repeat(np.arange(len(hashes)), end - length + 1 - first)
    edge = np.append(True, (own[1:] != own[:-1]) | (alive[1:] != alive[:-1]))
    begin = np.flatnonzero(edge)
    last = np.append(begin[1:], len(own)) - 1
    keep = alive[begin]
    own = own[begin[keep]]
    return hashes[own], begin[keep], last[keep] + length, several[own]


def _append(array: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, char: np.ndarray, step: int) -> None:
    """Put suffixes into their characters' buckets, in order, from the heads on."""
    order = np.argsort(char, kind="stable")
    sizes = np.bincount(char, minlength=len(heads))
    shift = heads - step * (np.cumsum(sizes) - sizes)
    array[shift[char[order]] + step * np.arange(len(char))] = suffixes[order]
    heads += step * sizes


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost smaller suffixes."""
    sizes = np.bincount(text, minlength=257)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.full(len(text), -1, np.int32)
    marks = np.searchsorted(text[leftmost], np.arange(258))  # leftmost suffixes are sorted, so by character too
    heads = starts.copy()
    for char in np.flatnonzero(sizes):
        done = starts[char]
        while done < heads[char]:  # larger suffixes may lead to more of the same bucket
            part, done = array[done:heads[char]] - 1, heads[char]
            part = part[part >= 0]
            part = part[~smaller[part]]
            _append(array, heads, part, text[part], 1)
        part = leftmost[marks[char]:marks[char + 1]] - 1
        part = part[part >= 0]
        _append(array, heads, part, text[part], 1)
    tails = ends - 1
    for char in np.flatnonzero(sizes)[::-1]:
        done = ends[char] - 1
        while done > tails[char]:
            part, done = array[tails[char] + 1:done + 1][::-1] - 1, tails[char]
            part = part[part >= 0]
            part = part[smaller[part]]
            _append(array, tails, part, text[part], -1)
        part = array[starts[char]:heads[char]][::-1] - 1
        part = part[part >= 0]
        part = part[smaller[part]]
        _append(array, tails, part, text[part], -1)
    return array


def _firsts(values: np.ndarray) -> np.ndarray:
    """For each value, where the run of equal values around it starts."""
    change = np.append(True, values[1:] != values[:-1])
    return np.maximum.accumulate(np.where(change, np.arange(len(values)), 0))


def _order_of_ranks(rank: np.ndarray) -> np.ndarray:
    """Suffix array of a text of ranks, where a rank is the number of smaller ones; only ties are sorted on, by doubling."""
    rank = np.append(rank, -1)
    tied, reach = np.flatnonzero(np.bincount(rank[:-1], minlength=len(rank))[rank[:-1]] > 1), 1
    while len(tied):
        key = rank[tied] * len(rank) + rank[np.minimum(tied + reach, len(rank) - 1)] + 1
        order = np.argsort(key)
        tied, first = tied[order], _firsts(key[order])
        rank[tied] += first - _firsts(rank[tied])
        tied, reach = tied[np.bincount(first, minlength=len(first))[first] > 1], 2 * reach
    order = np.empty(len(rank) - 1, np.int64)
    order[rank[:-1]] = np.arange(len(order))
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix array of values from 1 to 256; the end of the text counts as smallest."""
    text = np.append(text.astype(np.uint16), np.uint16(0))  # numpy sorts two-byte numbers in linear time
    place = np.arange(len(text))
    change = np.append(text[1:] != text[:-1], True)
    next_change = np.minimum.accumulate(np.where(change, place, len(text))[::-1])[::-1]
    smaller = np.append(text[:-1] < text[np.minimum(next_change[:-1] + 1, len(text) - 1)], True)
    leftmost = np.flatnonzero(smaller & np.append(False, ~smaller[:-1]))
    # Strings from one leftmost smaller suffix to the next get ranks, by a first induction from text order.
    first = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = first[is_leftmost[first]]
    size = np.diff(np.append(leftmost, len(text) - 1)) + 1
    size_at = np.zeros(len(text), np.int64)
    size_at[leftmost] = size
    digest = _hashes(text, size_at[ordered], ordered) ^ size_at[ordered].astype(np.uint64)
    rank_at = np.zeros(len(text), np.int64)
    rank_at[ordered] = _firsts(digest)
    return _induce(text, smaller, leftmost[_order_of_ranks(rank_at[leftmost])])[1:]


def repeated_bytes(texts: list[bytes], places: np.ndarray, copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of the joined texts lie in a string that also starts elsewhere, and where each text starts.

    places has a number for each text that tells them apart; copies says how often the text occurs in the corpus.
    """
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    array = suffix_array(joined.astype(np.int64) + 1)
    own = np.searchsorted(starts, array, "right") - 1
    long = array - starts[own] + length <= sizes[own]
    array, own = array[long], own[long]
    covered = np.zeros(len(joined) + 1, np.int64)
    if len(array):
        digest = _hashes(joined, length, array)
        runs = np.flatnonzero(np.append(True, digest[1:] != digest[:-1]))
        place = _mixed(places[own]) + (array - starts[own]).astype(np.uint64)
        several = (np.minimum.reduceat(place, runs) != np.maximum.reduceat(place, runs)) | (np.maximum.reduceat(copies[own], runs) > 1)
        begin = array[np.repeat(several, np.diff(np.append(runs, len(array))))]
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + length, -1)
    return np.cumsum(covered[:-1]) > 0, starts


def _spans(marked: np.ndarray) -> np.ndarray:
    """Start and end of each run of marked bytes."""
    return np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))).reshape(-1, 2)


class SlotFilter:
    """Which 64-bit hashes may be in a set, by a bit for their first FILTER_BITS bits."""

    def __init__(self, hashes: DataFrame):
        """`hashes` has one column of longs; no more than the bits come to the driver."""
        slot = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS)
        buckets = hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow()
        bits = np.zeros((1 << FILTER_BITS - 15) * 4096 + 4096, np.uint8)  # a bucket has 32768 bits; bucket b holds slots 32768 (b - 1) + 1 on
        for bucket, packed in zip(buckets["bucket"].to_pylist(), buckets["bits"].to_pylist(), strict=True):
            bits[bucket * 4096:(bucket + 1) * 4096] = np.frombuffer(packed, np.uint8)
        self.shared = hashes.sparkSession.sparkContext.broadcast(bits)

    @staticmethod
    def test(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        bucket = np.where(slots > 0, 1 + (slots - 1) // 32768, 0)
        bit = np.where(slots > 0, (slots - 1) % 32768, 0)
        return (bits[bucket * 4096 + bit // 8] >> (bit % 8).astype(np.uint8) & 1).astype(bool)


def _mark(key: int, start: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A hash for a candidate at a place in the corpus."""
    place = np.uint64(key * BASE % 2**64) + start.astype(np.uint64)
    return _mixed(_mixed(place) ^ anchor)


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Spans of documents that lie in repeated strings: row_key, start, end (in bytes; they may overlap).

    docs has row_key (a long, unique for each row) and text.
    """
    rows = docs.select("row_key", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def only_hashes(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                if len(text) >= length:
                    hashes, _, _, several = anchors(np.frombuffer(text, np.uint8), min(SHORT, length))
                    found += [hashes, hashes[several]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))], ["anchor"])

    repeated = SlotFilter(rows.select("text").mapInArrow(only_hashes, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor")).shared

    def candidates_of(batch):
        """Anchor, start, end and `several` of each candidate text in a batch, with its row's key and text."""
        for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = candidates(np.frombuffer(text, np.uint8), length, lambda hashes: SlotFilter.test(repeated.value, hashes))
            yield key, text, found

    def places(batches):
        for batch in batches:
            same: dict[tuple, tuple[list, list, int]] = {}  # copies in the same batch travel as one row
            for key, text, found in candidates_of(batch):
                marks = _mark(key, found[1], found[0])
                for anchor, a, b, again, mark in zip(found[0].view(np.int64).tolist(), *(x.tolist() for x in found[1:]), marks.view(np.int64).tolist(), strict=True):
                    keys, starts, _ = same.setdefault((anchor, xxhash.xxh3_64_intdigest(text[a:b]) - 2**63, b - a, again), ([], [], mark))
                    keys.append(key)
                    starts.append(a)
            columns = [*zip(*same, strict=True)] if same else [()] * 4
            columns += [*zip(*same.values(), strict=True)] if same else [()] * 3
            longs = pa.list_(pa.int64())
            types = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), longs, longs, pa.int64()
            names = ["anchor", "digest", "size", "several", "row_keys", "starts", "mark"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    found = staged(rows.mapInArrow(places, "anchor long, digest long, size long, several boolean, row_keys array<long>, starts array<long>, mark long"), "candidates")
    kinds = found.groupBy("anchor", "digest").agg(F.first("size").alias("size"), F.sum(F.size("row_keys")).alias("copies"),
                                                  F.bool_or("several").alias("several"), F.min("mark").alias("mark"))
    mixed = kinds.groupBy("anchor").agg((F.bool_or("several") | (F.count(F.lit(1)) > 1)).alias("mixed"))
    kinds = staged(kinds.join(mixed, "anchor").where("mixed or copies > 1").drop("several"), "different-candidates")
    chosen = SlotFilter(kinds.where("mixed").select("mark")).shared

    def texts(batches):
        for batch in batches:
            anchor, marks, around = [], [], []
            for key, text, (hashes, first, end, _) in candidates_of(batch):
                own = _mark(key, first, hashes)
                wanted = SlotFilter.test(chosen.value, own)
                anchor.append(hashes[wanted].view(np.int64))
                marks.append(own[wanted].view(np.int64))
                around += [text[a:b] for a, b in zip(first[wanted].tolist(), end[wanted].tolist(), strict=True)]
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*anchor, none])), pa.array(np.concatenate([*marks, none])), pa.array(around, pa.binary())], ["anchor", "mark", "around"])

    def spans(table: pa.Table) -> pa.RecordBatch:
        marked, at = repeated_bytes(table["around"].to_pylist(), table["mark"].to_numpy().view(np.uint64), table["copies"].to_numpy(), length)
        runs = _spans(marked)
        own = np.searchsorted(at, runs[:, 0], "right") - 1
        pick = lambda name: pa.array(table[name].to_numpy()[own])
        return pa.RecordBatch.from_arrays([pick("anchor"), pick("digest"), pa.array(runs[:, 0] - at[own]), pa.array(runs[:, 1] - at[own])], ["anchor", "digest", "from", "to"])

    def shards(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("around").nbytes
            if size > SHARD:
                table = pa.Table.from_batches(held)
                whole = int(np.searchsorted(table["anchor"].to_numpy(), table["anchor"][-1].as_py()))
                if whole:
                    yield spans(table.slice(0, whole))
                held, size = table.slice(whole).to_batches(), 0
        if sum(b.num_rows for b in held):
            yield spans(pa.Table.from_batches(held))

    # A mark that the filter lets through by chance has no partner here.
    compared = rows.mapInArrow(texts, "anchor long, mark long, around binary").join(kinds.where("mixed").select("anchor", "digest", "mark", "copies"), ["anchor", "mark"])
    compared = compared.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(shards, "anchor long, digest long, from long, to long")
    equal = kinds.where("not mixed").select("anchor", "digest", F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))
    repeats = staged(compared.unionByName(equal), "repeated-candidates")
    here = found.join(repeats, ["anchor", "digest"]).select("from", "to", F.inline(F.arrays_zip("row_keys", "starts")))
    return here.select(F.col("row_keys").alias("row_key"), (F.col("starts") + F.col("from")).alias("start"), (F.col("starts") + F.col("to")).alias("end"))


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for whole, found in zip(text.to_pylist(), spans.to_pylist(), strict=True):
        change = np.zeros(len(whole) + 1, np.int64)
        if found:
            np.add.at(change, [s["start"] for s in found], 1)
            np.add.at(change, [s["end"] for s in found], -1)
        marked = np.cumsum(change[:-1]) > 0
        kept.append(np.frombuffer(whole, np.uint8)[~marked].tobytes())
        removed.append(int(marked.sum()))
        runs.append(len(_spans(marked)))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row's doc_id, n_bytes, and what stays: kept (binary), n_removed, n_spans (runs removed).

    A null text is empty. Rows that repeat are repeats like any other. Matches
    never cross rows; texts of fewer than `length` bytes stay whole.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same = rows.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count()
    if same:  # ids that do not name a row: number the rows, in a written table so that numbers stay
        rows = staged(rows.withColumn("row_key", F.monotonically_increasing_id()), "numbered")
    else:
        rows = rows.withColumn("row_key", F.col("doc_id"))
    spans = repeated_spans(rows, length).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    text = F.col("text").cast("binary")
    out = rows.join(spans, "row_key", "left").select("doc_id", F.length(text).cast("long").alias("n_bytes"), F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long")(text, "spans").alias("cut"))
    return out.select("doc_id", "n_bytes", "cut.*")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, what was removed, and a digest of the bytes that stay."""
    out = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
