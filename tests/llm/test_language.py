import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import language


def test_gradients_equal_differences():
    model = language.train([b"one text here", b"ein text da", b"un texte"], ["en", "de", "fr"], steps=1)
    text = np.frombuffer(b"some more text, etwas mehr Text, ici", np.uint8).reshape(3, 12)
    label = np.array([0, 1, 2])

    def loss():
        found = language._position_probabilities(model, language._read(model, text))
        return -np.log(found[:, label, np.arange(3)]).mean()

    for weights, gradient in zip(model.weights(), language._gradients(model, text, label), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[at] += 1e-2
        above = loss()
        weights[at] -= 2e-2
        below = loss()
        weights[at] += 1e-2
        assert gradient[at] == pytest.approx((above - below) / 2e-2, rel=0.02)


def test_held_out_accuracy_and_odd_texts(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.identify_document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right = found.agg(F.avg(F.expr("cast(lang_pred = lang as int)"))).first()[0]
    assert right > 0.96
    model = language.learn_languages(docs)
    rows = [(1, None), (2, ""), (3, "123 %%% 456"), (None, "the thing and the other"), (5, "the station and the other thing " * 5000)]
    got = {r.row.doc_id: r.language for r in language.identify(documents(rows), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, None, 5)] == ["und", "und", "und", "en", "en"]
    assert language.learn_languages(documents([])) is None
    assert {r.language.lang_pred for r in language.identify(documents(rows), None).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark, documents):
    """Seventy made-up languages, each with its own few letters."""
    rng = np.random.default_rng(4)
    rows = []
    for k in range(70):
        letters = [chr(0x4E00 + 64 * k + i) for i in range(6)]
        rows += [(100 * k + i, f"l{k:02d}", "".join(rng.choice(letters, 60))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.learn_languages(docs)
    assert model.languages == sorted({lang for _, lang, _ in rows})
    found = language.identify(docs, model).select("row.lang", "language.*").toPandas()
    assert ((found.lang == found.lang_pred) & (found.score > 0.3)).mean() > 0.9
