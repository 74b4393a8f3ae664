import os

from tokenizers import Tokenizer

from aerolake.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with what a word splitter may get wrong.
ODD = ["", None, "Hello, world!!  it's DON'T 'S x's .'s", "a<|startoftext|>b <|ENDOFTEXT|> .<|endoftext|>,",
       "été ÉTÉ Σίσυφος ΣΑΣ İstanbul", "tab\x1cfs\x85nel　wide", "1234 5x6 ½ ²", "漢字かな🙂🙂.🙂,", "\u0130# \u0130. a\u0130%b \u0130& \u0130", "x" * 5000,
       "Hello, world!!", "mail a.b@c.d #tag $5.00 100%% a_b", "\n \t", "one   two\r\nthree"] + ["rare%d word" % i for i in range(40)]


def test_equals_the_tokenizer(documents):
    tokenizer = Tokenizer.from_file(PATH)
    docs = documents([*enumerate(ODD), (None, "no id"), (3, "again"), (3, "again")])
    text = bpe.read_tokenizer(PATH)
    for table_words in (1_000_000, 5):
        got = bpe.decode(bpe.encode(docs, text, table_words), text).collect()
        expected = []
        for row in docs.collect():
            ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
            expected.append((row.doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
        assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))


def test_broadcast_table_is_bounded_by_bytes(documents):
    """Made-up text without spaces, where each document is a word of its own, among short words."""
    tokenizer = Tokenizer.from_file(PATH)
    rows = [(i, "漢字かな"[i % 4] * (i + 1) * 20 + " the thing" + " word%d" % i) for i in range(60)]
    text = bpe.read_tokenizer(PATH)
    words = bpe.word_table(documents(rows), text)
    rare = bpe.left_out(words, 600_000, 5_000)
    kept = words.where(~rare).collect()
    assert {"the", "thing"} <= {r.word for r in kept} and sum(len(r.word.encode()) + len(r.ids) for r in kept) <= 5_000
    assert bpe.left_out(words, 600_000, 10_000_000) is None
    got = {r.doc_id: r.ids for r in bpe.encode(documents(rows), text, table_bytes=5_000).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in rows}


def test_empty_table(documents):
    assert bpe.encode(documents([]), bpe.read_tokenizer(PATH)).count() == 0
