"""Toxicity of whole texts, also where the words are disguised.

A disguised word (`1d10t`, `i d i o t`, `i-d-i-o-t`, `idiooot`) is read as a word sent
through a noisy channel. Each of its characters stands for one or more letters or
for nothing, which makes a lattice, and the Viterbi algorithm finds the path that a
character model of the corpus likes best. The restored text is then scored by a
logistic model over its distinct words, in which most weights are zero.

The character model counts letter triples over all documents, labelled or not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.sampling import held_out, sample_per_class

#: What letters a character may stand for; the empty text is a separator.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SEPARATORS = set("-_.*~'`^/\\,:;=#%&")
ENDS = ".,!?;:%&#*$\"')]}>"
STARTS = "\"'([{<*#%&"
#: Pure signs and pure numbers, which hide no word.
NO_WORD = re.compile(rf"[\W_]*|[\d{re.escape(''.join(sorted(SEPARATORS)))}]*")
#: Characters that are often words by themselves.
ALONE = "aeiouyràéèó"
SPELLED = re.compile(r"(?: \S){3,}[.,!?]*(?= )")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
DOUBLED = re.compile(r"(.)\1+")
#: Codes of the character model: 0 between words, 1-26 for a-z, 27 for other letters.
KINDS = 28
_CODE = np.zeros(256, np.int32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = 27


def with_stems(words: set[str]) -> set[str]:
    """The words and their first four and five letters, so that unseen endings count too."""
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


def within_run(run: str) -> set[str]:
    """A run of spaced characters, also without neighbours at its ends that may not belong to the word.

    That is the first or last character, or up to four that are often words by themselves.
    """
    first, last = (min(max(len(run) - len(rest), 1), 4) for rest in (run.lstrip(ALONE), run.rstrip(ALONE)))
    return {run} | {run[a:len(run) - b] for a in range(first + 1) for b in range(last + 1) if len(run) - a - b > 2}


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter kind after two others, counted over every text."""
    def count(batches):
        total = np.zeros(KINDS**3, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                texts = batch.column(0).slice(start, 200).cast(pa.binary()).to_pylist()
                code = _CODE[np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8)]
                total += np.bincount((code[:-2] * KINDS + code[1:-1]) * KINDS + code[2:], minlength=KINDS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["triple", "n"])

    counts = np.full(KINDS**3, 0.5)
    for row in docs.where("text is not null").select("text").mapInArrow(count, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(KINDS, KINDS, KINDS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, letters: list) -> str:
    """The likeliest word behind a disguised one. A letter that repeats the last one may be dropped."""
    # A path is its last letter and the path before it, so that long words cost no more a character than short ones.
    paths: dict = {(0, 0): (0.0, None)}
    for char in word:
        after: dict = {}
        options = char if char.isalpha() else READINGS.get(char, "")
        for (before, last), (score, path) in paths.items():
            steps = [((last, _code(x)), score + letters[before][last][_code(x)], (x, path)) for x in options]
            if not options or (path and path[0] in options):
                steps.append(((before, last), score - (1.0 if options else 0.0), path))
            for state, total, longer in steps:
                if state not in after or after[state][0] < total:
                    after[state] = (total, longer)
        paths = after
    ends = [(score + letters[before][last][0], path) for (before, last), (score, path) in paths.items()]
    best = max(score for score, _ in ends)
    return max(_spelled(path) for score, path in ends if score == best)


def _spelled(path: tuple | None) -> str:
    found = []
    while path:
        letter, path = path
        found.append(letter)
    return "".join(reversed(found))


@dataclass
class ToxicityModel:
    """`words` has the weights of restored words; `single` leads from their form without double letters to them."""
    letters: list
    bias: float = 0.0
    words: dict[str, float] = field(default_factory=dict)
    single: dict[str, str] = field(default_factory=dict)
    known: dict[str, str] = field(default_factory=dict, repr=False)

    def restored_words(self, text: str) -> set[str]:
        """The distinct words of a text, in lower case, after restoration."""
        text = text.lower()
        tokens = set(text.split())
        runs = {x.replace(" ", "").rstrip(".,!?") for x in SPELLED.findall(f" {' '.join(text.split())} ")} if " " in text or "\n" in text else set()
        stretched = STRETCHED.search(text) is not None
        plain, disguised = set(), set().union(*map(within_run, runs))
        for token in tokens:
            if token.isalpha():
                word = token
            else:
                word = token.rstrip(ENDS).lstrip(STARTS)
                if token[-1] == "$":  # a sign at the end, or the letter s
                    disguised.add(token.lstrip(STARTS))
                if not word.isalpha():
                    disguised.add(word)
                    continue
            (disguised if stretched and STRETCHED.search(word) else plain).add(word)
        for word in disguised:
            if NO_WORD.fullmatch(word):
                continue
            if word not in self.known:
                if len(self.known) > 200_000:
                    self.known.clear()
                found = restore(word, self.letters)
                self.known[word] = self.single.get(DOUBLED.sub(r"\1", found), found)
            plain.add(self.known[word])
        return plain

    def probability(self, text: str) -> float:
        total = self.bias + sum(map(self.words.__getitem__, with_stems(self.restored_words(text)) & self.words.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(letters: np.ndarray, texts: list[str], labels: np.ndarray, share: float, candidates: int = 1500, sparsity: float = 2e-3) -> ToxicityModel:
    """Fit a sparse logistic model to the words that toxic texts have more often than others."""
    model = ToxicityModel(letters.tolist())
    found = [with_stems(model.restored_words(t)) for t in texts]
    counts: dict[str, list[int]] = {}
    for words, label in zip(found, labels, strict=True):
        for word in words:
            counts.setdefault(word, [0, 0])[int(label)] += 1
    ratio = {w: b * np.log((b + 1) / (a + 1)) for w, (a, b) in counts.items() if b >= 3 and b > 2 * a}
    names = sorted(ratio, key=lambda w: (-ratio[w], w))[:candidates]
    column = {w: k for k, w in enumerate(names)}
    held = np.zeros((len(texts), len(names)), np.float32)
    for i, words in enumerate(found):
        held[i, [column[w] for w in words & column.keys()]] = 1
    weight, bias, ahead = np.zeros(len(names), np.float32), 0.0, np.zeros(len(names), np.float32)
    probe = np.ones(len(names), np.float32)
    for _ in range(20):  # the largest singular value bounds the curvature
        probe = held.T @ (held @ (probe / max(float(np.linalg.norm(probe)), 1e-9)))
    rate = 3 * len(texts) / max(float(np.linalg.norm(probe)), 1.0)
    labels = labels.astype(np.float32)
    for step in range(400):  # accelerated proximal gradient: small weights become zero
        error = (1 / (1 + np.exp(-(held @ ahead + np.float32(bias)))) - labels).astype(np.float32)
        after = ahead - rate * (held.T @ error / len(texts))
        after = np.maximum(after - rate * sparsity, 0).astype(np.float32)
        ahead = after + np.float32(step / (step + 3)) * (after - weight)
        weight = after
        bias -= float(error.mean())
    kept = np.flatnonzero(weight > 0.1)
    drawn = float(labels.mean())
    model.bias = bias + np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    # The penalty shrinks all weights alike; refit the scale so that one clear word decides.
    scale = 8.0 / max(float(np.median(np.sort(weight)[::-1][:10])), 1e-3) if len(kept) else 1.0
    model.words = {names[k]: float(weight[k] * max(scale, 1.0)) for k in kept}
    model.single = {DOUBLED.sub(r"\1", w): w for w in model.words if w[-1] != "-"}
    model.known = {}
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> ToxicityModel | float:
    """Learn from up to per_label documents of each label. Where only one label (or none) is known, its share."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out())
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return float(counts.get(1, 0) > 0)
    chosen = sample_per_class(known, "toxic", counts, per_label)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").limit(4 * per_label).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    marks = np.array(rows["toxic"].to_pylist(), float)
    share = counts[1] / sum(counts.values())
    if len(set(marks)) < 2:
        return share
    return train(letter_model(docs), [t or "" for t in rows["text"].to_pylist()], marks, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel | float) -> DataFrame:
    """`row` (all columns of docs) and `score`, the probability of label 1, from the text alone.

    A null or empty text has no word and so the lowest score. Without two labels to
    tell apart every row gets the one share that is known.
    """
    if isinstance(model, float):
        return docs.select(F.struct("*").alias("row"), F.lit(model).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.probability(t or "") for t in text.to_pylist()], pa.float64())
    return docs.select(F.struct("*").alias("row"), F.arrow_udf(scores, "double").asNondeterministic()("text").alias("score"))


def score_document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Learn toxicity from the labelled documents and score every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
