import random
from collections import Counter

import numpy as np

from aerolake.llm import repeats


def brute(texts, length):
    """(kept, removed, runs) of each text, by looking at every string."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        marked = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                marked[i:i + length] = [True] * length
        runs = sum(m and not (i and marked[i - 1]) for i, m in enumerate(marked))
        out.append((bytes(b for b, m in zip(t, marked, strict=True) if not m), sum(marked), runs))
    return out


def test_suffix_arrays():
    rng = random.Random(4)
    for letters in ("a", "ab", "abcdefgh"):
        for n in (1, 2, 3, 10, 200):
            text = "".join(rng.choices(letters, k=n)).encode()
            assert repeats.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_equals_brute_force(documents):
    rng = random.Random(6)
    word = lambda: rng.choice(["the ", "été ", "on", "er", "ation ", "x", "qu\n"])
    passage = ["".join(word() for _ in range(rng.choice([50, 90, 300]))) for _ in range(6)]
    texts = ["".join(rng.choice([word() * 1, "".join(word() for _ in range(60)), rng.choice(passage)]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    texts += [None, "", "a" * 700, "ab" * 300, texts[0], texts[1] + "!", "solo text " * 40, "b" * 199, "c" * 200, "d" * 201]
    expected = brute([(t or "").encode() for t in texts], 200)
    for ids in (list(range(len(texts))), [None, 5, 5, *range(3, len(texts))]):
        got = repeats.remove_repeats(documents(zip(ids, texts, strict=True))).collect()
        assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in got) == sorted((str(i), len((t or "").encode()), *e) for i, t, e in zip(ids, texts, expected, strict=True))
    assert repeats.remove_repeats(documents([])).count() == 0
