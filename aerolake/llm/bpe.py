"""Byte-pair encoding of whole documents, and decoding.

Most words of a corpus are repeats, so each distinct word is encoded once:

1. split every text into words and count them (partial counts per task);
2. encode each distinct word with the tokenizer and stage the word table;
3. put the ids back by word position. The most frequent words, up to
   `table_words` of them and `table_bytes`, travel to the tasks as a broadcast table.
   Positions of rarer and very long words stay open; those words are joined with the word table and
   their ids are filled in at their positions.

Words are cut at white space and between a letter or digit and `. , ! % * & $ #`,
where this family of tokenizers (lower case, white space dropped, punctuation
apart from letters) always ends a piece, so a text's ids are its words' ids in a row.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import staged

#: White space as the tokenizers library reads `\s`.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Without U+0130, whose lower case ends in a combining dot that belongs to the sign after it.
LETTER = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
WORD = re.compile(f"[{LETTER}]++(?![^{SPACE}.,!%*&$#])|[^{SPACE}]+")
#: Control characters at which str.split cuts, though they are no white space to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Distinct chunks that a task counts, and whose ids it remembers, before it starts anew.
HELD_CHUNKS = 400_000
REMEMBERED_CHUNKS = 100_000
#: Characters that a task reads before it hands on its counts.
HELD_CHARS = 50_000_000
#: Bytes of a word and its ids from which on it is neither remembered nor broadcast, unless all words fit.
LONG_WORD = 1000


def chunks_of(text: str) -> list[str]:
    """The text cut at white space; lower-cased where that is known to change no id."""
    if "<|" not in text:
        try:
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
    if any(c in text for c in SEPARATORS):
        return re.findall(f"[^{SPACE}]+", text)
    return text.split()


class PerChunk(dict):
    """Remembers what `make` returns for each chunk, as most chunks of a corpus are repeats."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, chunk: str):
        made = self.make(chunk)
        if len(chunk) <= LONG_WORD:
            self[chunk] = made
        return made

    def of(self, text: str):
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
        return map(self.__getitem__, chunks_of(text))


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _loaded(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _id_type(tokenizer_json: str) -> np.dtype:
    """Two bytes an id where the vocabulary allows; the highest value marks an open position."""
    return np.dtype("<u2" if _loaded(tokenizer_json).get_vocab_size() < 0xFFFF else "<u4")


def word_table(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Every distinct word of `docs.text` with its count and packed ids: word, n, ids."""
    dtype = _id_type(tokenizer_json)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def words_in(chunks: Counter) -> pa.RecordBatch:
        counts: dict[str, int] = {}
        while chunks:  # frees each chunk as its words are counted
            chunk, n = chunks.popitem()
            for word in WORD.findall(chunk):
                counts[word] = counts.get(word, 0) + n
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        chunks, read = Counter(), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                chunks.update(chunks_of(text))
                read += len(text)
                if len(chunks) > HELD_CHUNKS or read > HELD_CHARS:
                    yield words_in(chunks)
                    chunks, read = Counter(), 0
        yield words_in(chunks)

    def encode_words(batches):
        tokenizer = _loaded(shared.value)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            ids = pa.array([np.array(e.ids, dtype).tobytes() for e in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), ids], ["word", "n", "ids"])

    counted = (docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
               .groupBy("word").agg(F.sum("n").alias("n")))
    return staged(counted.mapInArrow(encode_words, "word string, n long, ids binary"), "bpe-words")


def left_out(words: DataFrame, table_words: int, table_bytes: int) -> Column | None:
    """Which words stay out of a table of at most `table_words` words and `table_bytes` bytes; None if all fit.

    The most frequent words go in, but none of over LONG_WORD bytes: in text without
    spaces a word can be a whole document.
    """
    size = F.octet_length("word") + F.octet_length("ids")
    short = size <= LONG_WORD
    step = F.floor(F.log2("n") * 8)
    steps = words.groupBy(step.alias("step")).agg(
        F.count("*").alias("words"), F.sum(size).alias("bytes"), F.count_if(short).alias("short_words"),
        F.coalesce(F.sum(F.when(short, size)), F.lit(0)).alias("short_bytes"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    if sum(r["words"] for r in steps) <= table_words and sum(r["bytes"] for r in steps) <= table_bytes:
        return None
    least = None
    for row in steps:
        table_words -= row["short_words"]
        table_bytes -= row["short_bytes"]
        if table_words < 0 or table_bytes < 0:
            break
        least = row["least"]
    return F.lit(True) if least is None else ~short | (F.col("n") < least)


def encode(docs: DataFrame, tokenizer_json: str, table_words: int = 600_000, table_bytes: int = 32_000_000) -> DataFrame:
    """Token ids of every text: doc_id, ids (array of int), one row per input row.

    Equal to the tokenizer's own encoding of the whole text without special
    tokens added; the special tokens' strings in a text are read as such. A null or
    empty text has no ids. Repeated rows and null doc_ids are kept as they are; other columns
    are not used.
    """
    dtype = _id_type(tokenizer_json)
    hole = b"\xff" * dtype.itemsize
    words = word_table(docs, tokenizer_json)
    rare = left_out(words, table_words, table_bytes)
    frequent = (words if rare is None else words.where(~rare)).select("word", "ids").toArrow()
    table = docs.sparkSession.sparkContext.broadcast(
        dict(zip(frequent["word"].to_pylist(), frequent["ids"].to_pylist(), strict=True)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def put_ids(batches):
        known = table.value
        packed = PerChunk(lambda chunk: b"".join([known.get(word, hole) for word in WORD.findall(chunk)]))
        squeeze = zstandard.ZstdCompressor(level=5).compress
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(squeeze(b"".join(packed.of(text))))
                keys.append(_row_key(doc_id, text))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(ids, pa.binary())], ["doc_id", "row_key", "packed"])

    def open_words(batches):
        known = table.value
        unknown = PerChunk(lambda chunk: [word for word in WORD.findall(chunk) if word not in known])
        for batch in batches:
            keys, slots, rare = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                missing = list(chain.from_iterable(unknown.of(text)))
                keys += [_row_key(doc_id, text)] * len(missing)
                slots += range(len(missing))
                rare += missing
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(slots, pa.int32()), pa.array(rare, pa.string())], ["row_key", "slot", "word"])

    encoded = texts.mapInArrow(put_ids, "doc_id long, row_key binary, packed binary")
    if rare is not None:
        found = (texts.mapInArrow(open_words, "row_key binary, slot int, word string")
                 .join(words.where(rare).select("word", "ids"), "word")
                 .groupBy("row_key").agg(F.collect_set(F.struct("slot", "ids")).alias("fills")))
        encoded = encoded.join(found, "row_key", "left")
    else:
        encoded = encoded.withColumn("fills", F.lit(None).cast("array<struct<slot:int,ids:binary>>"))

    def unpacked(packed: pa.Array, fills: pa.Array) -> pa.Array:
        unsqueeze = zstandard.ZstdDecompressor().decompress
        whole = [_filled(unsqueeze(p), f, dtype) if f else unsqueeze(p) for p, f in zip(packed.to_pylist(), fills.to_pylist(), strict=True)]
        ends = np.cumsum([0] + [len(x) // dtype.itemsize for x in whole])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(whole), dtype).astype(np.int32)))

    return encoded.select("doc_id", F.arrow_udf(unpacked, "array<int>")("packed", "fills").alias("ids"))


def _row_key(doc_id: int | None, text: str) -> bytes:
    """Names a row; rows that share it are equal, and so are their ids."""
    return xxhash.xxh3_128_digest(f"{doc_id}\n{text}".encode("utf-8", "surrogatepass"))


def _filled(packed: bytes, fills: list[dict], dtype: np.dtype) -> bytes:
    """Put the rare words' ids at the open positions, in order."""
    size, parts, done = dtype.itemsize, [], 0
    holes = np.flatnonzero(np.frombuffer(packed, dtype) == np.iinfo(dtype).max)
    for at, fill in zip(holes.tolist(), sorted(fills, key=lambda x: x["slot"]), strict=True):
        parts += [packed[done:at * size], fill["ids"]]
        done = (at + 1) * size
    return b"".join([*parts, packed[done:]])


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds `decoded`: each id's piece, joined by one space as the tokenizer does without a decoder.

    The id-to-piece table is as large as the vocabulary and goes to every task.
    A null list of ids decodes to null, an empty one to the empty text.
    """
    tokenizer = _loaded(tokenizer_json)
    pieces = [""] * (1 + max(tokenizer.get_vocab(True).values()))
    for piece, at in tokenizer.get_vocab(True).items():
        pieces[at] = piece
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def joined(ids: pa.Array) -> pa.Array:
        texts = pa.array(shared.value, pa.string()).take(ids.flatten())
        sizes = np.asarray(pc.fill_null(pc.list_value_length(ids), 0))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), texts)
        return pc.if_else(ids.is_valid(), pc.binary_join(lists, " "), None)

    return encoded.withColumn("decoded", F.arrow_udf(joined, "string")("ids"))


def encode_and_decode_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the number of ids and digests of ids and decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer_json = read_tokenizer(path)
    both = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_json), tokenizer_json)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
