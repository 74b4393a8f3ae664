import math
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from aerolake.llm import quality, toxicity

#: Made-up texts: missing, empty, without words, long, and with odd characters.
ODD = [(1, None), (2, ""), (3, " \n\n"), (4, "1234 $$$ !!"), (None, "no id"), (6, "word " * 60_000), (7, "x" * 50_000), (8, "漢字 🙂 \x00 é")]
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("query, label, least", [(quality.score_document_quality, "quality", 0.95), (toxicity.score_document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, query, label, least):
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    rows = query(spark, FOLDER).where("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > least


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents(ODD)
    folder_docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    for model, score in ((quality.learn_quality(folder_docs, labels), quality.score_quality), (toxicity.learn_toxicity(folder_docs, labels), toxicity.score_toxicity)):
        found = score(docs, model).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
        assert score(docs.where("false"), model).count() == 0
    none = labels.where("false")
    assert {r.score for r in quality.score_quality(docs, quality.learn_quality(folder_docs, none)).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(folder_docs, none)).collect()} == {0.0}


def test_restoration_is_the_best_of_all_readings():
    rng = random.Random(8)
    letters = [[[math.log(rng.random()) for _ in range(toxicity.KINDS)] for _ in range(toxicity.KINDS)] for _ in range(toxicity.KINDS)]

    def readings(word, text="", score=0.0, state=(0, 0)):
        if not word:
            yield score + letters[state[0]][state[1]][0]
            return
        options = word[0] if word[0].isalpha() else toxicity.READINGS.get(word[0], "")
        for x in options:
            yield from readings(word[1:], text + x, score + letters[state[0]][state[1]][ord(x) - 96], (state[1], ord(x) - 96))
        if not options or (text and text[-1] in options):
            yield from readings(word[1:], text, score - bool(options), state)

    for _ in range(300):
        word = "".join(rng.choices("ab1!l-0o3e$s", k=rng.randrange(1, 8)))
        found = toxicity.restore(word, letters)
        assert max(readings(word)) == pytest.approx(best_of(word, found, letters)), word


def best_of(word, text, letters):
    """Score of the best way to read the word as the text."""
    ways = {(0, 0, 0): 0.0}  # letters read, the last two
    for char in word:
        after = {}
        options = char if char.isalpha() else toxicity.READINGS.get(char, "")
        for (n, a, b), score in ways.items():
            steps = [((n + 1, b, ord(text[n]) - 96), score + letters[a][b][ord(text[n]) - 96])] if n < len(text) and text[n] in options else []
            if not options or (n and text[n - 1] in options):
                steps.append(((n, a, b), score - bool(options)))
            for state, total in steps:
                after[state] = max(after.get(state, total), total)
        ways = after
    return max(score + letters[a][b][0] for (n, a, b), score in ways.items() if n == len(text))


def test_long_tokens_take_linear_time():
    """Made-up data in base64, as documents hold it."""
    letters = [[[-3.0] * toxicity.KINDS] * toxicity.KINDS] * toxicity.KINDS
    token = "aGVsbG8gd29ybGQ1" * 25_000
    start = time.perf_counter()
    assert len(toxicity.restore(token.lower(), letters)) > 300_000
    assert time.perf_counter() - start < 20


def test_disguised_words_are_restored(spark):
    """The disguises are made up; the character model comes from the documents."""
    letters = toxicity.letter_model(spark.read.parquet(f"{FOLDER}/documents.parquet")).tolist()
    for word in ("th1ng", "th-i-n-g", "thiiiing", "7hing"):
        assert toxicity.restore(word, letters) == "thing"


def test_heavily_disguised_and_spaced_words_count(spark):
    """The texts are made up; the character model comes from the documents."""
    letters = toxicity.letter_model(spark.read.parquet(f"{FOLDER}/documents.parquet")).tolist()
    words = {"idiot": 9.0, "asshole": 9.0, "ass": 9.0}
    model = toxicity.ToxicityModel(letters, -4.0, words, {toxicity.DOUBLED.sub(r"\1", w): w for w in words})
    for text in ("1d107", "455h0l3", "i---d---i---o---t", "4$$", "you 1d10t.", "what a i d i o t", "i d i o t I say", "u r a i d i o t!", "x i d i o t"):
        assert model.probability(text) > 0.9, text
    for text in ("455", "4,550.00", "$$$ --- !!!", "$100", "b c d e f", "2024-10-07", "an idea"):
        assert model.probability(text) < 0.1, text
