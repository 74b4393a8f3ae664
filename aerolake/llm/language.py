"""Language identification by a recurrent network over bytes.

A bidirectional gated recurrent network reads a text's bytes, gives every
position a probability for each language, and a document's probabilities are the
mean over all its positions. It is small (8 units each way) and trained here in
numpy by backpropagation through time, on a bounded sample of short windows.
Texts are read in windows of 128 bytes, thousands at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.sampling import held_out, sample_per_class

UNDETERMINED = "und"
#: Bytes read in one go when documents are labelled; 0 pads the last window.
WINDOW = 128
#: Windows that run through the network together.
TOGETHER = 1024


@dataclass
class LanguageModel:
    """Weights; the first axis of each array but `bias` is the direction.

    `byte` (2, 3H, 256) is what a byte adds to the update gate, reset gate and
    candidate state, `state` (2, 3H, H) what the last state adds, `shift` (2, H, 1)
    a constant within the reset gate, `out` (2, languages, H) reads the states.
    """
    languages: list[str]
    byte: np.ndarray
    state: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.byte, self.state, self.shift, self.out, self.bias]


def _read(model: LanguageModel, text: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (2, steps, H, windows) after each byte of text (windows, steps), in reading order of each direction."""
    units = model.state.shape[2]
    forward = np.ascontiguousarray(text.T, np.intp)
    both = [forward, forward[::-1]]
    state = np.zeros((2, units, text.shape[0]), np.float32)
    states = np.empty((2, text.shape[1], units, text.shape[0]), np.float32)
    from_byte = np.empty((2, 3 * units, text.shape[0]), np.float32)
    for step in range(text.shape[1]):
        for d in (0, 1):
            np.take(model.byte[d], both[d][step], axis=1, out=from_byte[d], mode="clip")
        from_state = model.state @ state
        gates = from_byte[:, :2 * units] + from_state[:, :2 * units]
        gates *= 0.5  # the logistic function, by tanh
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:, :units], gates[:, units:]
        inner = from_state[:, 2 * units:] + model.shift
        candidate = reset * inner
        candidate += from_byte[:, 2 * units:]
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((np.stack([both[d][step] for d in (0, 1)]), state, update, reset, inner, candidate))
        state = state - candidate
        state *= update
        state += candidate
        states[:, step] = state
    return states


def _position_probabilities(model: LanguageModel, states: np.ndarray) -> np.ndarray:
    """(steps, languages, windows)"""
    scores = model.out[0] @ states[0]
    scores += (model.out[1] @ states[1])[::-1]
    scores += model.bias
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(model: LanguageModel, text: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time of the mean cross-entropy over all positions."""
    trace: list = []
    states = _read(model, text, trace)
    error = _position_probabilities(model, states)
    error[:, label, np.arange(len(label))] -= 1
    error /= error.shape[0] * error.shape[2]
    by_direction = np.stack([error, error[::-1]])
    grad = [np.zeros_like(w) for w in model.weights()]
    grad[3][:] = (by_direction @ states.transpose(0, 1, 3, 2)).sum(axis=1)
    grad[4][:] = error.sum(axis=(0, 2))[:, None]
    from_out = model.out.transpose(0, 2, 1)[:, None] @ by_direction
    later = np.zeros_like(states[:, 0])
    which = np.eye(256, dtype=np.float32)
    for step in reversed(range(len(trace))):
        read, before, update, reset, inner, candidate = trace[step]
        d_state = from_out[:, step] + later
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_update = d_state * (before - candidate) * update * (1 - update)
        d_reset = d_candidate * inner * reset * (1 - reset)
        d_inner = d_candidate * reset
        d_from_state = np.concatenate([d_update, d_reset, d_inner], axis=1)
        grad[0] += np.concatenate([d_update, d_reset, d_candidate], axis=1) @ which[read]
        grad[1] += d_from_state @ before.transpose(0, 2, 1)
        grad[2] += d_inner.sum(axis=2, keepdims=True)
        later = d_state * update + model.state.transpose(0, 2, 1) @ d_from_state
    return grad


def train(texts: list[bytes], labels: list[str], units: int = 8, steps: int = 300, batch: int = 128, length: int = 48) -> LanguageModel:
    """Fit the network to windows of labelled text; the same input gives the same model."""
    rng = np.random.default_rng(7)
    languages = sorted(set(labels))
    n = len(languages)
    model = LanguageModel(languages, *(rng.normal(0, scale, shape).astype(np.float32) for scale, shape in (
        (0.3, (2, 3 * units, 256)), (0.3, (2, 3 * units, units)), (0.0, (2, units, 1)), (0.3, (2, n, units)), (0.0, (n, 1)))))
    windows = np.zeros((len(texts), length), np.uint8)
    for i, text in enumerate(texts):
        windows[i, :len(text[:length])] = np.frombuffer(text[:length], np.uint8)
    known = np.searchsorted(languages, labels)
    members = [np.flatnonzero(known == k) for k in range(n)]
    mean, square = [np.zeros_like(w) for w in model.weights()], [np.zeros_like(w) for w in model.weights()]
    for step in range(1, steps + 1):
        pick = np.array([rng.choice(members[k]) for k in rng.integers(0, n, batch)])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(model.weights(), _gradients(model, windows[pick], known[pick]), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def probabilities(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """(texts, languages): mean over every byte of each text; empty texts get zeros."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    total = np.zeros((len(texts), len(model.languages)))
    pieces = (t[i:i + WINDOW].ljust(WINDOW, b"\0") for t in texts for i in range(0, len(t), WINDOW))
    for start in range(0, len(owner), TOGETHER):
        own = owner[start:start + TOGETHER]
        text = np.frombuffer(b"".join(next(pieces) for _ in own), np.uint8).reshape(-1, WINDOW)
        found = _position_probabilities(model, _read(model, text))
        found *= (text.T != 0)[:, None]
        np.add.at(total, own, found.sum(axis=0).T)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def learn_languages(docs: DataFrame, per_language: int = 400, windows: int = 4, sample: int = 25_600) -> LanguageModel | None:
    """Train on a bounded sample of every labelled language: per_language documents each, fewer
    where all together would be over `sample`, and `windows` short windows from each. None without labels."""
    labelled = docs.select("doc_id", "lang").where(~held_out() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not counts:
        return None
    per_language = min(per_language, max(sample // len(counts), 8))
    chosen = sample_per_class(labelled, "lang", counts, per_language)
    span = F.greatest(F.length("text") - 48, F.lit(1))
    cuts = [F.substring("text", (F.lit(1) + F.pmod(F.xxhash64("doc_id", F.lit(i)), span)).cast("int"), F.lit(48)) for i in range(windows)]
    rows = (docs.select("doc_id", "lang", "text").where(r"text rlike '\\p{L}'").join(chosen, ["doc_id", "lang"], "left_semi")
            .select("lang", F.explode(F.array(*cuts)).alias("text")).limit(2 * len(counts) * per_language * windows).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")]))
    if not rows.num_rows:
        return None
    return train([t.encode() for t in rows["text"].to_pylist()], rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`row` (all columns of docs) and `language` (lang_pred, score) for each row.

    A text that is null or has no letter is undetermined ('und', score 0), as is
    every text if there was nothing to learn from. Only the text decides.
    """
    def predict(text: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(text), 500):
            found = probabilities(model, [t or b"" for t in text.slice(start, 500).cast(pa.binary()).to_pylist()])
            names += [model.languages[i] for i in found.argmax(axis=1)]
            scores += found.max(axis=1).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.select(F.struct("*").alias("row"), nothing.alias("language"))
    found = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()  # so that no filter repeats it
    marked = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), found("text").alias("language"))
    return marked.select("row", F.when(F.col("letters"), F.col("language")).otherwise(nothing).alias("language"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from the labelled documents and predict every document's."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, learn_languages(docs))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "language.lang_pred", "language.score")
