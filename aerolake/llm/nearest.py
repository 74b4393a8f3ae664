"""Nearest neighbours of many vectors by an adaptive scan of dimensions.

Vectors are sorted into lists around centres that are fitted on a bounded sample,
and a query looks into the lists whose centres are nearest. Within a list vectors
are rotated at random, so that the first dimensions give a fair estimate of the
whole distance. They are read in blocks of columns: after each block, a test drops
the candidates whose partial distance is already too large to be among the nearest,
so most candidates cost a few columns only. Survivors get their exact distance.

Long lists are cut into parts, as are the queries that visit them, so no task
holds more than a part of each, however common one vector is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that a part of a list has on average, and queries that visit it together.
PART, QUERIES = 8192, 1024
#: Columns in a block, and the slack of the test in standard deviations of the estimate.
BLOCK, SLACK = 16, 1.5


def usable(vectors: DataFrame) -> DataFrame:
    """Without vectors that are null, zero, or hold a null or non-finite component."""
    finite = "exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return vectors.where(f"vec_id is not null and embedding is not null and coalesce({finite}, false)").select("vec_id", "embedding")


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means on the sample; a list that loses its members keeps its centre."""
    rng = np.random.default_rng(5)
    distinct = np.unique(sample, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:lists]].copy()
    for _ in range(rounds):
        own = _squares(sample, centres).argmin(axis=1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, x, len(centres)) for x in sample.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of the vectors to each query, itself left out: query position, vector position, distance."""
    size = vectors.shape[1]
    turned, asked = vectors @ rotation, queries @ rotation
    best = np.full(len(queries), np.inf)
    found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    step = 1024
    for start in range(0, len(vectors), step):
        part = turned[start:start + step]
        squares = _squares(asked[:, :BLOCK], part[:, :BLOCK])
        bound = lambda used: (used / size) * (1 + SLACK / np.sqrt(used)) ** 2 if used < size else 1 + 1e-9
        q, v = np.nonzero((squares <= best[:, None] * bound(min(BLOCK, size)) + 1e-9) & (query_ids[:, None] != ids[start:start + step]))
        partial = squares[q, v]
        for column in range(BLOCK, size, BLOCK):
            block = slice(column, column + BLOCK)
            partial = partial + ((asked[q, block] - part[v, block]) ** 2).sum(axis=1)
            alive = partial <= best[q] * bound(min(column + BLOCK, size)) + 1e-9
            q, v, partial = q[alive], v[alive], partial[alive]
        exact = np.sqrt(((queries[q] - vectors[v + start]) ** 2).sum(axis=1))
        q, v, exact = (np.concatenate(x) for x in zip(found[0], (q, v + start, exact), strict=True))
        order = np.lexsort((ids[v], exact, q))
        q, v, exact = q[order], v[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found = [(q[rank < k], v[rank < k], exact[rank < k])]
        last = rank == k - 1
        best[q[last]] = exact[last] ** 2
    return found[0]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, sample: int = 20_000, most_lists: int = 4096, share: float = 0.8) -> DataFrame:
    """Each query's k nearest vectors found: query_id, rank, vec_id, score (Euclidean distance).

    Both tables have vec_id and embedding. Unusable vectors take no part, nor do those
    of another length than most have (the smaller length, if two are as frequent). A vector
    is not its own neighbour; ties go to the smaller vec_id. The centres are fitted on up to `sample`
    vectors, all vectors are indexed, and a query visits `share` of the lists (four at least).
    With fewer than k other vectors in those lists a query has fewer rows.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = sizes or (0, 0)
    vectors, queries = (table.where(F.size("embedding") == size) for table in (vectors, queries))
    share_drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_200_000 * min(1.0, sample / max(total, 1)))
    drawn = _matrix(vectors.where(share_drawn).limit(sample).toArrow().sort_by("vec_id")["embedding"])
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(drawn):
        return spark.createDataFrame([], schema)
    centres = fit_centres(drawn, int(np.clip(np.sqrt(total) / 4, 1, most_lists)))
    visits = max(4, round(len(centres) * share))
    rotation = np.linalg.qr(np.random.default_rng(9).normal(size=(drawn.shape[1],) * 2))[0]

    def lists_of(count: int):
        def near(embedding: pa.Array) -> pa.Array:
            order = np.argsort(_squares(_matrix(embedding), centres), axis=1, kind="stable")[:, :count].astype(np.int32)
            ends = np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(order.ravel()))
        return F.arrow_udf(near, "array<int>")("embedding")

    placed = vectors.select("vec_id", "embedding", lists_of(1)[0].alias("list"))
    asked = queries.select("vec_id", "embedding", F.explode(lists_of(visits)).alias("list"))
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    groups = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("groups"))
    cuts = sizes.join(groups, "list").collect()  # a row for each list, of which there are most_lists at most
    if not cuts:
        return spark.createDataFrame([], schema)
    cuts = F.broadcast(spark.createDataFrame(cuts, "list int, parts int, groups int"))
    draw = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = placed.join(cuts, "list").select("list", draw("parts").alias("part"), every("groups").alias("group"), "vec_id", "embedding")
    asked = asked.join(cuts, "list").select("list", draw("groups").alias("group"), every("parts").alias("part"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = right["vec_id"].to_numpy(), left["query_id"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, v, score = scan(_matrix(left["query"]), query_ids, _matrix(right["embedding"]), ids, rotation, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    keys = ["list", "part", "group"]
    found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
