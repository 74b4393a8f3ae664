"""Finds benchmark passages in documents, also with a few edits.

By the q-gram lemma, a text within k edits of a passage of m characters shares at
least m - q + 1 - k q of its q-grams, and these lie on diagonals (position in the
document less position in the passage) that are at most k apart. So each task
looks up the q-grams of its documents in an index of the passages, counts them in
overlapping bands of diagonals, and only for bands that reach the bound aligns
the passage with that region, within the band.

Case and runs of white space are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a q-gram. Passages that are too short for their edits have smaller ones.
Q = 12
SMALLER = (8, 4)
#: log2 of the slots of the table that says which q-grams may be in the index.
FILTER_BITS = 22


def normalise(text: str) -> bytes:
    return " ".join(text.lower().split()).encode()


def grams(text: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the q (12, 8 or 4) bytes from each position on."""
    if len(text) < q:
        return np.zeros(0, np.uint64)
    pairs = text[:-1] | text[1:] << np.uint64(8)
    fours = pairs[:-2] | pairs[2:] << np.uint64(16)
    if q == 4:
        return fours * np.uint64(0x9E3779B97F4A7C15)
    eights = fours[:-4] | fours[4:] << np.uint64(32)
    if q == 8:
        return eights * np.uint64(0x9E3779B97F4A7C15)
    return (eights[:-4] ^ fours[8:] * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PassageIndex:
    """`gram` is sorted; `item` and `offset` say where each occurs."""
    ids: list[int]
    texts: list[bytes]
    edits: np.ndarray
    least: np.ndarray
    gram: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    q: int = Q

    @classmethod
    def build(cls, ids: list[int], texts: list[str], edit_rate: float, q: int = Q) -> PassageIndex:
        """Edits are limited to those with which a passage still shares a q-gram for certain."""
        plain = [normalise(t) for t in texts]
        sizes = np.array([len(t) for t in plain], np.int64)
        edits = np.minimum((sizes * edit_rate).astype(np.int64), np.maximum(sizes - q, 0) // q)
        found = [grams(np.frombuffer(t, np.uint8).astype(np.uint64), q) for t in plain]
        gram = np.concatenate([*found, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(found)), [len(g) for g in found])
        offset = np.concatenate([*(np.arange(len(g)) for g in found), np.zeros(0, np.int64)])
        order = np.argsort(gram, kind="stable")
        return cls(ids, plain, edits, sizes - q + 1 - edits * q, gram[order], item[order], offset[order], q)

    @classmethod
    def build_all(cls, ids: list[int], texts: list[str], edit_rate: float) -> list[PassageIndex]:
        """An index for each size of q-gram; a passage is in that of the largest which allows all its edits."""
        parts: dict[int, list[int]] = {Q: []}
        for i, text in enumerate(texts):
            size = len(normalise(text))
            if size < Q:  # see short_passages
                continue
            fit = (q for q in (Q, *SMALLER) if q * (int(size * edit_rate) + 1) <= size)
            parts.setdefault(next(fit, SMALLER[-1]), []).append(i)
        return [cls.build([ids[i] for i in part], [texts[i] for i in part], edit_rate, q) for q, part in parts.items()]

    def maybe(self) -> np.ndarray:
        table = np.zeros(1 << FILTER_BITS, bool)
        table[self.gram >> np.uint64(64 - FILTER_BITS)] = True
        return table


def short_passages(ids: list[int], texts: list[str]) -> dict[bytes, list[int]]:
    """Passages of fewer than Q bytes, which allow no edit: they are looked up whole."""
    short: dict[bytes, list[int]] = {}
    for i, text in zip(ids, texts, strict=True):
        plain = normalise(text)
        if 0 < len(plain) < Q:
            short.setdefault(plain, []).append(i)
    return short


def find_short(text: bytes, short: dict[bytes, list[int]]) -> list[dict]:
    """The short passages that stand in a normalised text as whole words."""
    words = text.split(b" ")
    held = set()
    for size in {p.count(b" ") + 1 for p in short}:
        held |= short.keys() & {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}
    return [{"item_id": i, "edits": 0, "passage": p.decode()} for p in sorted(held) for i in short[p]]


def aligned(passage: bytes, region: bytes, edits: int) -> tuple[int, int]:
    """Fewest edits between the passage and any part of the region, and where that part ends.

    Row i of the table holds the region's positions i .. i + width, the band.
    """
    exact = region.find(passage)
    if exact >= 0:
        return 0, exact + len(passage)
    width = max(len(region) - len(passage), 0) + edits + 1
    text = np.frombuffer(region.ljust(len(passage) + width, b"\0"), np.uint8)
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, char in enumerate(passage):
        after = row + (text[i:i + width] != char)
        after[:-1] = np.minimum(after[:-1], row[1:] + 1)
        row = np.minimum.accumulate(after - steps) + steps
        if row.min() > edits:
            break
    return int(row.min()), len(passage) + int(row.argmin())


def find_passages(texts: list[bytes], index: PassageIndex, maybe: np.ndarray) -> list[list[dict]]:
    """For each normalised text the passages that it holds."""
    found: list[list[dict]] = [[] for _ in texts]
    whole = np.frombuffer(b"\0".join(texts), np.uint8)
    gram = grams(whole.astype(np.uint64), index.q)
    at = np.flatnonzero(maybe[gram >> np.uint64(64 - FILTER_BITS)])
    first = np.searchsorted(index.gram, gram[at], "left")
    many = np.searchsorted(index.gram, gram[at], "right") - first
    at, first, many = at[many > 0], first[many > 0], many[many > 0]
    if not len(at):
        return found
    entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
    item, diagonal = index.item[entry], np.repeat(at, many) - index.offset[entry]
    # Band b of a passage spans the diagonals from b (k + 1) to (b + 2)(k + 1); a diagonal is in two bands.
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    own = np.searchsorted(starts, np.repeat(at, many), "right") - 1
    step = index.edits[item] + 1
    band = diagonal // step
    keys = np.stack([np.tile(own, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
    (own, item, band), counts = np.unique(keys, axis=1, return_counts=True)
    done = set()
    for k in np.flatnonzero(counts >= np.maximum(index.least[item], 1)):
        text, i, edits = int(own[k]), int(item[k]), int(index.edits[item[k]])
        if (text, i) in done:
            continue
        low = max(int(band[k]) * (edits + 1) - int(starts[text]) - edits, 0)
        region = texts[text][low:low + len(index.texts[i]) + 4 * edits + 4]
        distance, end = aligned(index.texts[i], region, edits)
        if distance <= edits:
            done.add((text, i))
            passage = region[max(end - len(index.texts[i]), 0):end].decode("utf-8", "ignore")
            found[text].append({"item_id": index.ids[i], "edits": distance, "passage": passage})
    return found


def passages_in(text: Column | str, benchmark: DataFrame, edit_rate: float = 0.05, slice_chars: int = 4_000_000) -> Column:
    """Array of the benchmark's passages that a text holds: item_id, edits, passage (as found).

    A passage counts as held if a part of the text is within edit_rate of its
    length in edits. Passages of fewer than 12 bytes must stand there as whole
    words; null and empty ones match nothing; equal passages are all named. The index goes to every task in slices
    of at most slice_chars characters, however large the benchmark is.
    """
    spark = benchmark.sparkSession
    known = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    slices = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // slice_chars
    parts = []
    for number in range(slices):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).orderBy("item_id", "text").toArrow()
        items = rows["item_id"].to_pylist(), rows["text"].to_pylist()
        shared = spark.sparkContext.broadcast((PassageIndex.build_all(*items, edit_rate), short_passages(*items)))

        def search(batches, shared=shared):
            indexes, short = shared.value
            indexes = [(index, index.maybe()) for index in indexes]
            for text in batches:
                found = []
                for start in range(0, len(text), 200):
                    texts = [normalise(t or "") for t in text.slice(start, 200).to_pylist()]
                    parts = [find_passages(texts, index, maybe) for index, maybe in indexes]
                    if short:
                        parts.append([find_short(t, short) for t in texts])
                    found += [list(chain.from_iterable(held)) for held in zip(*parts, strict=True)]
                yield pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("passage", pa.string())])))

        kind = "array<struct<item_id:long,edits:int,passage:string>>"
        parts.append(F.arrow_udf(search, kind, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()(text))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05) -> DataFrame:
    """The rows of docs that hold no passage of the benchmark. Null and empty texts hold none."""
    return (docs.select(F.struct("*").alias("row"), passages_in("text", benchmark, edit_rate).alias("found"))
            .where(F.size("found") == 0).select("row.*"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every document and benchmark passage that it holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = passages_in("text", spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.explode("found").alias("held")).select("doc_id", "held.*")
