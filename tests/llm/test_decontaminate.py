import random

from aerolake.llm import decontaminate as dc


def plain_distance(passage, text):
    """Fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        after = [i]
        for j, b in enumerate(text, 1):
            after.append(min(row[j - 1] + (a != b), row[j] + 1, after[j - 1] + 1))
        row = after
    return min(row)


def test_equals_brute_force(spark, documents):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices(["the", "an", "ti", "on", "er", "é"], k=rng.randrange(1, 4))) for _ in range(n))
    items = [(i, words(rng.choice([3, 15, 40]))) for i in range(12)] + [(12, None), (13, "tiny"), (15, "Tiny"), (16, "on ti"), (17, "é"), (None, words(20)), (14, "")]
    texts = [None, "", "tiny", words(3000)]
    for k in range(80):
        passage = list(rng.choice(items[:12])[1])
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8, 12])):
            at = rng.randrange(len(passage))
            passage[at:at + rng.choice([0, 1])] = rng.choice(["", "x", "yz"])
        text = "".join(passage)
        texts.append(words(rng.randrange(30)) + rng.choice([" ", "\n", ""]) + (text.upper() if k % 5 == 0 else text.replace(" ", "  ")) + " " + words(20))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, passage in items:
            plain = dc.normalise(passage or "")
            edits = len(plain) // 20
            whole = dc.normalise(text or "")
            if item_id is not None and plain and (plain_distance(plain, whole) <= edits if len(plain) >= dc.Q else b" " + plain + b" " in b" " + whole + b" "):
                expected.add((doc_id, item_id))
    docs = documents(enumerate(texts))
    for slice_chars in (4_000_000, 400):
        found = docs.select("doc_id", dc.passages_in("text", benchmark, slice_chars=slice_chars).alias("found")).collect()
        assert {(r.doc_id, x.item_id) for r in found for x in r.found} == expected
    kept = dc.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert kept.columns == docs.columns
    assert dc.drop_contaminated(docs, benchmark.where("false")).count() == len(texts)


def test_short_passages_have_their_whole_budget(spark, documents):
    """Made-up passages of each length up to 80 bytes, with as many spread edits as 5 % allow, and one more."""
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    items = [(size, "".join(rng.choices(letters, k=size))) for size in range(12, 81)]
    texts = []
    for more in (0, 1):
        for size, passage in items:
            edits = size // 20 + more
            changed = list(passage)
            for k in range(edits):
                changed[(k + 1) * size // (edits + 1)] = "#"
            texts.append((1000 * more + size, "before " + "".join(changed) + " after"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = documents(texts).select("doc_id", dc.passages_in("text", benchmark).alias("found")).collect()
    assert {(r.doc_id, x.item_id, x.edits) for r in found for x in r.found} == {(size, size, size // 20) for size, _ in items}
