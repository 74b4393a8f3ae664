import itertools
import random
import re
from hashlib import sha256

import pytest

from aerolake.llm import conversations as C

BLANK = " \t\n\v\f\r"


def all_edits(codes):
    """(cost, audit) by trying every sequence of edits in a plain recursion over the roles so far."""
    best = (0, "") if not codes else None
    limit = 3 * len(codes)  # deleting every turn

    def go(i, roles, cost, audit):
        nonlocal best
        if cost > limit or (best and (cost, audit) > best) or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if i < len(codes):
            role, fault = divmod(codes[i], 4)
            go(i + 1, roles, cost + 3, audit + "D")
            if fault < 2:
                go(i + 1, roles + "sua?"[role], cost + fault, audit + "K")
                for r in "ua":
                    go(i + 1, roles + r, cost + 2 + fault, audit + "R")
        for r in "ua":
            go(i, roles + r, cost + 2, audit + "I")
    go(0, "", 0, "")
    return best


def test_equals_every_sequence_of_edits():
    cases = [list(c) for n in range(3) for c in itertools.product(range(16), repeat=n)]
    rng = random.Random(5)
    cases += [[rng.choice([0, 4, 4, 5, 8, 8, 9, 6, 12]) for _ in range(rng.randrange(3, 6))] for _ in range(150)]
    for codes in cases:
        assert C.cheapest_edits(codes) == all_edits(codes), codes


def test_long_conversations_take_linear_time():
    cost, audit = C.cheapest_edits([0, *[4, 8] * 50_000, 4])
    assert cost == 2 and audit == "K" * 100_002 + "I"


def by_hand(turns):
    """Report and digest of one conversation from plain lists."""
    seen, codes = set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        fault = 3 if not text.strip(BLANK) else 2 if (role, text) in seen else int(text.rstrip(BLANK)[-1] not in ".!?")
        seen.add((role, text))
        codes.append(4 * ("sua".find(role[:1]) if role[:1] in tuple("sua") else 3) + fault)
    cost, audit = all_edits(codes)
    lines, i = [], 0
    for e in audit:
        if e in "KRI":
            role = turns[i][1] if e == "K" else "assistant" if lines and lines[-1].startswith("u") else "user"
            lines.append(f"{role}:{'' if e == 'I' else turns[i][2]}")
        i += e != "I"
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = ["".join((r or "?")[0] for _, r, _ in two) for two in zip(turns, turns[1:], strict=False)]
    count = lambda k: sum(c % 4 == k for c in codes)
    return gaps, count(3), count(2), count(1), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("piece", [3, 4096])
def test_equals_a_conversation_worked_out_by_hand(spark, monkeypatch, piece):
    monkeypatch.setattr(C, "PIECE", piece)
    rng = random.Random(2)
    # Turns made up for this test.
    texts = ["Hello.", "Hello.", "  ", "", None, "cut off", "Yes! \n", "Ä ö?", "x" * 9000 + "."]
    said = {k: [(t + 2 * (t > 2), rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool"]), rng.choice(texts)) for t in range(rng.randrange(1, 6))] for k in range(40)}
    said[40] = [(None, "assistant", "a."), (None, "user", "b."), (3, "user", "b."), (3, "user", "b.")]
    said[None] = [(1, "user", "no name.")]
    rows = [(k, *turn, "x", 1) for k, turns in said.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, said string, position long")
    report, repaired = C.repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in C.conversation_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, sha256().hexdigest())) for r in report.collect()}
    assert got == {k: by_hand(turns) for k, turns in said.items()}


def test_an_empty_table_gives_nothing(spark):
    report, repaired = C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == C.conversation_digests(repaired).count() == 0
