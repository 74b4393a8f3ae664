"""All stages over a small corpus that the test makes up, against what each stage should keep."""

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer


def test_every_stage_decides(spark, tmp_path):
    rng = random.Random(3)
    words = {"en": "the and over under quick brown fox jumps lazy dog river stone".split(), "es": "el la sobre bajo rápido zorro salta perro río piedra con niño".split()}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, say(lang, 60), lang) for i, lang in enumerate(["en", "es"] * 60)]
    # 201 has the words of another document in other lines; 202 holds the benchmark passage; 203 to 205 have no letters.
    shared = "this very line stands in two of the documents"
    passage = say("en", 30)
    rows[3] = (3, rows[3][1] + "\n" + shared, "es")
    rows += [(200, say("en", 70) + "\n" + shared.upper(), "en"), (201, rows[10][1].replace(" ", "\n", 1), "en"), (202, say("en", 20) + " " + passage + " " + say("en", 20), "en"), (203, None, "en"), (204, "1234 5678", "en"), (205, "", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    texts = {i: t for i, t, _ in rows} | {200: rows[120][1].split("\n")[0]}
    assert got.keys() == texts.keys() - {201, 202, 203, 204, 205}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, r in got.items():
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
