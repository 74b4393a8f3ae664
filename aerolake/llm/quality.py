"""A quality classifier: a factorisation machine over whole texts.

Its inputs are the hashed words of a text, each by its share of the text, and
statistics of the text's structure (length, capitals, digits, symbols, repeated
words and lines) in steps. Beside a weight, every input has a short vector, and each
pair of inputs adds the product of their vectors. With the sum-of-squares identity,
half of (sum of v x)^2 - sum of (v x)^2, all pairs cost no more than one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.sampling import held_out, sample_per_class

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: Hashed words take the first 2**WORD_BITS inputs, the structure's steps the rest.
WORD_BITS = 17
STATISTICS, STEPS = 7, 10
INPUTS = (1 << WORD_BITS) + STATISTICS * STEPS
FACTORS = 4

_BYTE = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LOWERED = np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint8)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_BLANK = (_BYTE <= 32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hashed_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of letters, without regard to the case of A-Z, and where it starts."""
    letter = np.concatenate([[False], _LETTER[text], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((_LOWERED[text].astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(text)), dtype=np.uint64, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(text) + 1)[starts]
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9), starts


def inputs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inputs that are not zero: which text, which input, its value."""
    whole = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    hashes, at = hashed_words(whole)
    own = np.searchsorted(starts, at, "right") - 1
    words = np.bincount(own, minlength=len(texts))
    slots = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    key, counts = np.unique(own << WORD_BITS | slots, return_counts=True)
    text, slot = key >> WORD_BITS, key & ((1 << WORD_BITS) - 1)
    distinct = np.bincount(text, minlength=len(texts))
    size = np.diff(starts)
    share = lambda mask: np.add.reduceat(mask[whole], starts[:-1], dtype=np.int64) / size
    lines = [t.split(b"\n") for t in texts]
    symbols = share(~(_LETTER | _DIGIT | _BLANK))
    statistics = np.stack([
        np.log2(size + 1) / 20, 3 * share(_UPPER), 5 * share(_DIGIT), 3 * symbols,
        distinct / np.maximum(words, 1), np.array([len(set(x)) / len(x) for x in lines]), size / np.maximum(words, 1) / 15], axis=1)
    steps = np.clip(statistics * STEPS, 0, STEPS - 1).astype(np.int64) + np.arange(STATISTICS) * STEPS + (1 << WORD_BITS)
    return (np.concatenate([text, np.repeat(np.arange(len(texts)), STATISTICS)]), np.concatenate([slot, steps.ravel()]),
            np.concatenate([counts / np.sqrt(np.maximum(words, 1))[text] / 4, np.ones(steps.size)]).astype(np.float32))


@dataclass
class FactorisationMachine:
    """`weight` has a column for an input's own weight and FACTORS for its vector."""
    bias: float
    weight: np.ndarray

    def sums(self, text: np.ndarray, which: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.weight[which] * value[:, None]
        total = np.stack([np.bincount(text, scaled[:, k], n) for k in range(1 + FACTORS)], axis=1)
        squares = np.bincount(text, (scaled[:, 1:] ** 2).sum(axis=1), n)
        return scaled, total, self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1) - squares)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.sums(*inputs_of(texts), len(texts))[2], -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, share: float, rounds: int = 8, batch: int = 64) -> FactorisationMachine:
    """Fit by gradient steps scaled per input; `share` is the share of label 1 outside the sample."""
    rng = np.random.default_rng(11)
    model = FactorisationMachine(0.0, np.concatenate([np.zeros((INPUTS, 1)), rng.normal(0, 0.05, (INPUTS, FACTORS))], axis=1).astype(np.float32))
    seen = np.full_like(model.weight, 1e-2)
    parts = [inputs_of(texts[i:i + 500]) for i in range(0, len(texts), 500)]
    text = np.concatenate([p[0] + 500 * i for i, p in enumerate(parts)])
    order = np.argsort(text, kind="stable")
    text, which, value = text[order], np.concatenate([p[1] for p in parts])[order], np.concatenate([p[2] for p in parts])[order]
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    for _ in range(rounds):
        shuffled = rng.permutation(len(texts))
        for start in range(0, len(texts), batch):
            pick = shuffled[start:start + batch]
            entries = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in pick])
            own = np.repeat(np.arange(len(pick)), ends[pick + 1] - ends[pick])
            scaled, total, score = model.sums(own, which[entries], value[entries], len(pick))
            error = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[pick]) / len(pick)).astype(np.float32)
            slope = np.concatenate([np.ones((len(own), 1)), total[own, 1:] - scaled[:, 1:]], axis=1)
            inputs, back = np.unique(which[entries], return_inverse=True)
            grad = np.stack([np.bincount(back, x, len(inputs)) for x in (slope * (error[own] * value[entries])[:, None]).T], axis=1) + 1e-5 * model.weight[inputs]
            seen[inputs] += grad ** 2
            model.weight[inputs] -= (0.05 * grad / np.sqrt(seen[inputs])).astype(np.float32)
            model.bias -= 0.1 * float(error.sum())
    drawn = float(np.mean(labels))
    model.bias += np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> FactorisationMachine | float:
    """Learn from up to per_label documents of each label. Where only one label (or none) is known, its share."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out())
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return float(counts.get(1, 0) > 0) if counts else 0.5
    chosen = sample_per_class(known, "quality", counts, per_label)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").limit(4 * per_label).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    marks = np.array(rows["quality"].to_pylist(), float)
    share = counts[1] / sum(counts.values())
    if len(set(marks)) < 2:
        return share
    return train([(t or "").encode() for t in rows["text"].to_pylist()], marks, share)


def score_quality(docs: DataFrame, model: FactorisationMachine | float) -> DataFrame:
    """`row` (all columns of docs) and `score`, the probability of label 1, from the text alone.

    Null and empty texts are scored like others, by their structure. Without two
    labels to tell apart every row gets the one share that is known.
    """
    if isinstance(model, float):
        return docs.select(F.struct("*").alias("row"), F.lit(model).alias("score"))

    def scores(text: pa.Array) -> pa.Array:
        found = [model.probabilities([t or b"" for t in text.slice(i, 200).cast(pa.binary()).to_pylist()]) for i in range(0, len(text), 200)]
        return pa.array(np.concatenate([*found, np.zeros(0)]))
    return docs.select(F.struct("*").alias("row"), F.arrow_udf(scores, "double").asNondeterministic()("text").alias("score"))


def score_document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Learn quality from the labelled documents and score every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
