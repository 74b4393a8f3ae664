import random

import numpy as np
import xxhash

from aerolake.llm import simhash as sh
from aerolake.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")).split(b" ") if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, max_bits):
    """Smallest position reachable through links of at most max_bits."""
    root = list(range(len(values)))
    for _ in values:
        before = list(root)
        for i, a in enumerate(values):
            for j, b in enumerate(values[:i]):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    return root


def test_documents(documents):
    rng = random.Random(1)
    word = lambda: rng.choice(["Alpha", "beta", "gamma", "DELTA", "été", "x"]) + str(rng.randrange(50))
    texts = [" ".join(word() for _ in range(rng.choice([0, 1, 2, 3, 40, 300, 900]))) for _ in range(60)]
    texts += [t + " more" for t in texts[:30]] + texts[:10] + [None, "\x0b \n", "a b\tc  d"]
    rows = [(i, t) for i, t in enumerate(texts)]
    expected = [plain_fingerprint(t) for t in texts]
    component = groups_of(expected, 2)
    got = {r.doc_id: r for r in sh.near_duplicate_groups(documents(rows)).collect()}
    assert len(got) == len(rows)
    assert [got[i].fingerprint % 2**64 for i, _ in rows] == expected
    assert [got[i].component_id for i, _ in rows] == component
    left = sh.keep_one_of_each_group(documents([*rows, (None, "no id at all"), (5, texts[5]), (0, texts[0])]))
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in left.collect()) == [-1, *sorted(set(component))]
    assert sh.near_duplicate_groups(documents([])).count() == 0


def test_rows_without_or_with_repeated_ids(documents):
    """Different texts stay apart though they have no doc_id or share one; the texts are made up."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(7)]
    near = next(t for t in (texts[0] + f" {i}" for i in range(1000)) if 1 <= (plain_fingerprint(t) ^ plain_fingerprint(texts[0])).bit_count() <= 2)
    rows = [(1, texts[0]), (None, near), (None, texts[1]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, texts[4]), (2, texts[4]), (3, texts[5]), (3, near), (4, texts[6])]
    left = sorted((r.doc_id or 0, r.text) for r in sh.keep_one_of_each_group(documents(rows)).collect())
    assert left == sorted([(1, texts[0]), (0, texts[1]), (0, texts[2]), (2, texts[3]), (2, texts[4]), (3, texts[5]), (4, texts[6])])
    names = {(r.fingerprint % 2**64, r.component_id) for r in sh.near_duplicate_groups(documents(rows)).collect()}
    assert names == {(plain_fingerprint(t), i) for i, t in [(1, texts[0]), (1, near), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, texts[4]), (3, texts[5]), (4, texts[6])]}


def test_links_of_crowded_subtrees(spark):
    """Values around few centres, with subtrees small enough to be cut again and again."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(5)] + [0, 2**64 - 1]
    values = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.choice([0, 1]) << rng.randrange(64)) for c in centres for _ in range(40)})
    df = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    for subtree in (30, 20_000):
        links = sh.link_fingerprints(df, 2, subtree).collect()
        at = {v: i for i, v in enumerate(values)}
        root = list(range(len(values)))
        assert len(links) < 3 * 80 * len(values)
        for _ in values:
            before = list(root)
            for a, b in links:
                i, j = at[a % 2**64], at[b % 2**64]
                root[i] = root[j] = min(root[i], root[j])
            if before == root:
                break
        assert root == groups_of(values, 2)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(1000, 1100), 1000)}
