"""A Merkle manifest of a dataset, and proofs that documents belong to it.

Each row is a leaf: the digest of its fields. The leaves of a language, ordered by
doc_id, form a tree in which every run of eight nodes has their joint digest as
parent; the roots of all languages, in order, form a last tree with the root of
the dataset on top. With the siblings on its way to the root, its proof, a row can
be checked without any other row.

The trees are worked through by time-forward processing. Every node has a label,
(level, index). A priority queue ordered by label delivers digests from children
to parents, so each node is ready when its label comes up. A task holds the queue
for three levels above a run of 512 nodes; what leaves the run is written to a
table, and Spark's shuffle and sort bring it to the task of the next three levels.
In the reversed order of labels, parents then deliver the rest of the proof to
their children, down to the leaves.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.positions import with_positions
from aerolake.session import staged
from aerolake.sources.tables import bounded_broadcast

FAN = 8
#: Levels that one task works through at once.
LEVELS = 3
RUN = FAN ** LEVELS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: '-' for a null, else the number of bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree; a single leaf is its own root."""
    levels = 0
    while FAN ** levels < size:
        levels += 1
    return levels


def sweep_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Digest of the node that lies `levels` above all of the given nodes, and the children of every node between."""
    if not levels:
        return digests[0], {}
    queue = [((1, i // FAN), i, d) for i, d in enumerate(digests)]  # (label of the receiver, sender, digest): already in order
    children: dict[tuple[int, int], list[str]] = {}
    while True:
        label = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        children[label] = received
        level, index = label
        if level == levels:
            return digest(*received), children
        heapq.heappush(queue, ((level + 1, index // FAN), index, digest(*received)))


Proof = tuple[list[str], list[str]]


def sweep_down(count: int, levels: int, children: dict[tuple[int, int], list[str]], above: Proof) -> list[Proof]:
    """Each node's siblings to its left and to its right, joined, for every level up to the root.

    `above` is the proof of the node on top.
    """
    proofs = {(levels, 0): above}
    for label in reversed(children):
        (level, index), (left, right) = label, proofs.pop(label)
        own = children[label]
        for k in range(len(own)):
            proofs[level - 1, index * FAN + k] = ["".join(own[:k]), *left], ["".join(own[k + 1:]), *right]
    return [proofs[0, i] for i in range(count)]


def fold(leaf: str, proof: Proof) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(*proof, strict=True):
        leaf = digest(left, leaf, right)
    return leaf


def _run() -> Column:
    return F.expr(f"`index` div {RUN}").alias("run")


def _sorted(nodes: pa.Table, base: int) -> tuple[pa.Table, int]:
    """The nodes of a run in order, and how many levels of their tree this round adds."""
    nodes = nodes.sort_by("index")
    return nodes, max(0, min(LEVELS, height(nodes["size"][0].as_py()) - base))


def _top_of(base: int):
    def up(run: pa.Table) -> pa.Table:
        run, levels = _sorted(run, base)
        top, _ = sweep_up(run["digest"].to_pylist(), levels)
        first = run.slice(0, 1)
        return pa.table({"tree": first["tree"], "index": [first["index"][0].as_py() // RUN], "size": first["size"], "digest": [top]})
    return up


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes (tree, index, size, digest), each three levels above the last, until every tree has one node."""
    rounds = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    for base in range(0, height(largest), LEVELS):
        runs = rounds[-1].select("tree", "index", "size", "digest", _run()).groupBy("tree", "run")
        rounds.append(staged(runs.applyInArrow(_top_of(base), "tree long, index long, size long, digest string"), "manifest-nodes"))
    return rounds


PROOF_SCHEMA = "tree long, index long, digest string, subroot string, left array<string>, right array<string>"


def _proofs_below(nodes: DataFrame, tops: DataFrame, base: int, finish, schema: str) -> DataFrame:
    """Hand the proofs of `tops` down to the nodes three levels below: `finish` makes a result of each run and its proofs.

    The proof of a top travels once for all the nodes below it.
    """
    def down(run: pa.Table, top: pa.Table) -> pa.Table:
        run, levels = _sorted(run, base)
        _, children = sweep_up(run["digest"].to_pylist(), levels)
        above = top["left"][0].as_py(), top["right"][0].as_py()
        return finish(run, top["subroot"][0].as_py(), sweep_down(len(run), levels, children, above))
    below = nodes.withColumn("run", _run()).groupBy("tree", "run")
    return below.cogroup(tops.withColumnRenamed("index", "run").groupBy("tree", "run")).applyInArrow(down, schema)


def _proof_rows(run: pa.Table, subroot: str | None, proofs: list[Proof]) -> pa.Table:
    left, right = ([p[side] for p in proofs] for side in (0, 1))
    strings = pa.list_(pa.string())
    return pa.table({"tree": run["tree"], "index": run["index"], "digest": run["digest"], "subroot": pa.array([subroot] * len(run), pa.string()),
                     "left": pa.array(left, strings), "right": pa.array(right, strings)})


def _checked_leaves(run: pa.Table, subroot: str | None, proofs: list[Proof]) -> pa.Table:
    together = ["".join(text for level in zip(*p, strict=True) for text in level) for p in proofs]
    folded = [fold(leaf, p) for leaf, p in zip(run["received"].to_pylist(), proofs, strict=True)]
    return pa.table({"doc_id": run["doc_id"], "leaf": run["digest"], "subroot": pa.array([subroot] * len(run), pa.string()),
                     "proof_sha256": [digest(t) for t in together], "folded_root": folded})


def check_documents(docs: DataFrame, received: dict[str, str] | None = None, fields: list[str] = FIELDS) -> DataFrame:
    """Build the manifest of docs and check a received copy of every row against it.

    `received` names, for each field that may have changed, the column with the
    value that was received; by default the rows are checked against themselves.
    Returns doc_id, leaf, subroot (of the language), root, proof_sha256 (digest of
    the siblings from the leaf up), folded_root (from the received row and the
    siblings) and verified, whether it is the root.

    Nulls and empty texts are told apart; a null language is one of its own and comes first. Rows
    that share a doc_id, or have none, are ordered by their digests. An empty table
    has no root and gives no rows. Columns that are no fields play no part.
    """
    received = received or {}
    leaves = docs.select("doc_id", "lang", row_digest([F.col(f) for f in fields]).alias("digest"),
                         row_digest([F.col(received.get(f, f)) for f in fields]).alias("received"))
    leaves = with_positions(leaves, [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("digest"), F.asc("received")])
    trees = leaves.groupBy("lang").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("size"))
    trees = bounded_broadcast(with_positions(trees, [F.asc("start")], "tree").withColumnRenamed("lang", "tree_lang"))
    leaves = leaves.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang")))
    leaves = staged(leaves.select("doc_id", "tree", (F.col("position") - F.col("start")).alias("index"), "size", "digest", "received"), "manifest-leaves")

    rounds = _rounds(leaves)
    languages = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"), "digest")
    languages = languages.crossJoin(F.broadcast(languages.agg(F.count(F.lit(1)).alias("size"))))  # one row
    upper = _rounds(staged(languages, "manifest-nodes"))
    root = upper[-1].select("digest").first()

    nothing = F.array().cast("array<string>")
    proofs = upper[-1].select("tree", "index", "digest", F.lit(None).cast("string").alias("subroot"), nothing.alias("left"), nothing.alias("right"))
    for k in range(len(upper) - 2, -1, -1):
        proofs = staged(_proofs_below(upper[k], proofs, k * LEVELS, _proof_rows, PROOF_SCHEMA), "manifest-proofs")
    # The leaves of the last tree are the roots of the languages.
    proofs = proofs.select(F.col("index").alias("tree"), F.lit(0).cast("long").alias("index"), "digest", F.col("digest").alias("subroot"), "left", "right")
    for k in range(len(rounds) - 2, 0, -1):
        proofs = staged(_proofs_below(rounds[k], proofs, k * LEVELS, _proof_rows, PROOF_SCHEMA), "manifest-proofs")
    checked = _proofs_below(leaves, proofs, 0, _checked_leaves, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(root.digest if root else None).cast("string")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
