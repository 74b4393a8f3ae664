from hashlib import sha256

import pytest

from aerolake.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and proof parts of each leaf, level by level, by plain recursion."""
    if len(nodes) <= 1:
        return nodes[0], [[] for _ in nodes]
    runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
    root, above = tree([h(*run) for run in runs])
    return root, [[("".join(nodes[i // 8 * 8:i]), "".join(nodes[i + 1:i // 8 * 8 + 8])), *above[i // 8]] for i in range(len(nodes))]


def brute(rows):
    leaf = lambda r: h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    langs = {}
    for r in rows:
        langs.setdefault(r[2], []).append(r)
    ordered = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in ordered:
        group = sorted(langs[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append(([(r[0], leaf(r)) for r in group], *tree([leaf(r) for r in group])))
    root, above = tree([t[1] for t in trees])
    out = []
    for (leaves, subroot, proofs), upper in zip(trees, above, strict=True):
        out += [(i, d, subroot, root, h(*("".join(p) for p in proof + upper))) for (i, d), proof in zip(leaves, proofs, strict=True)]
    return sorted(out, key=str)


@pytest.fixture()
def docs(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, received string, size long, tree string"
    return lambda rows: spark.createDataFrame([(*r, None if r[4] is None else r[4].replace("Q", "q"), 1, "x") for r in rows], schema)


@pytest.mark.parametrize("sizes", [{"en": 700, None: 9, "": 1, "é": 8, "zz": 65}, {"en": 1}, {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_equals_plain_recursion(docs, sizes):
    rows = [(1000 * k + i, None if i % 5 == 0 else "s", lang, i, f"tëxt {'Q' if i % 3 == 0 else ''} {i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "a", "en", None, None), (None, "b", "en", None, ""), (1, "s", "en", 1, "again"), (1, "s", "en", 1, "again")]
    got = manifest.check_documents(docs(rows), received={"text": "received"}).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=str) == brute(rows)
    changed = {r[0] for r in rows if r[4] and "Q" in r[4]}
    assert all(r.verified == (r.doc_id not in changed) == (r.folded_root == r.root) for r in got)


def test_an_empty_table_gives_no_rows(docs):
    assert manifest.check_documents(docs([])).count() == 0
