import random

import pytest

from aerolake.llm import line_dedup as ld


def brute(rows, min_chars=10):
    first = {}
    split = [(ld.LAST if i is None else i, (t or "").split("\n")) for i, t in rows]
    key = lambda x: x.strip(" \t\n\v\f\r").encode().lower().decode()
    for i, lines in split:
        for x in lines:
            first[key(x)] = min(first.get(key(x), i), i)
    return [(i, len(lines), "\n".join(x for x in lines if len(key(x)) < min_chars or first[key(x)] == i)) for i, lines in split]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_equals_brute_force(spark, documents, partitions):
    rng = random.Random(3)
    pool = ["the same common line", " The Same common LINE\t", "short", "", "éééééééééé", "ééééé", *(f"some other line {i}" for i in range(30))]
    rows = [(i, "\n".join(rng.choices(pool, weights=[40, 20] + [1] * 34, k=rng.randrange(1, 12)))) for i in range(150)]
    rows += [(500, None), (501, ""), (None, "the same common line\nx"), (None, "only here, in a row without id"), (7, rows[7][1]), (7, "another text of row seven"), (502, "z" * 100_000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ld.drop_repeated_lines(documents(rows)).select("row.doc_id", "lines.*").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((ld.LAST if r.doc_id is None else r.doc_id, r.n_lines, r.text) for r in got) == sorted(brute(rows))


def test_keeps_columns_and_empty_tables(documents):
    docs = documents([(1, None), (2, "a line that repeats"), (3, "a line that repeats")])
    out = ld.drop_repeated_lines(docs).select("row.*")
    assert out.schema.names == docs.schema.names
    assert {r.doc_id: r.text for r in out.collect()} == {1: None, 2: "a line that repeats", 3: ""}
    assert ld.drop_repeated_lines(documents([])).count() == 0
