import os

import numpy as np

from aerolake.llm import nearest


def brute(rows, k):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for i, v in good:
        if i % 100 == 0:
            near = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in good if j != i)[:k]
            out[i] = near
    return out


def test_recall_and_exact_scores(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    expected = brute([(r.vec_id, r.embedding) for r in vectors.collect()], 10)
    got = {}
    for r in nearest.nearest_embeddings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got.keys() == expected.keys() and all(len(x) == 10 and x == sorted(x) for x in got.values())
    hits = [len({j for _, j in got[i]} & {j for _, j in expected[i]}) for i in expected]
    assert np.mean(hits) >= 9.3
    scores = {(i, j): s for i, x in expected.items() for s, j in x}
    assert all(abs(scores[i, j] - s) < 1e-12 for i, x in got.items() for s, j in x if (i, j) in scores)


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(i, [float(i), 1.0]) for i in range(0, 500, 50)] + [(i, [1.0, 2.0, float(i), 4.0]) for i in (600, 601, 700)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest(df.where("vec_id % 100 = 0"), df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == brute(rows[:10], 10)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (100, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (200, [None, 1.0]), (5, [2.0, 2.0]), (None, [1.0, 1.0]), (6, [float("inf"), 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in nearest.nearest(df.where("vec_id % 100 = 0"), df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == brute(rows, 10)
    assert nearest.nearest(df.where("false"), df).count() == 0 == nearest.nearest(df, df.where("false")).count()
