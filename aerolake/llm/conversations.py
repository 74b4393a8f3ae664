"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A whole conversation is nothing, or an optional system turn and then pairs of a
user and an assistant turn. The cheapest edits that make it so are a shortest path
through a lattice: its nodes are (turns read, state of the pattern), its edges are
the edits. It is found by Dijkstra's search from both ends at once; all crossings
of equal cost are finished, and of the paths over them the one whose edits come
first in the alphabet is taken.

A turn takes part in the search as one character for its role and fault, so that
even a conversation with a large share of all turns fits into one task. Its
duplicates are found, and its texts are moved, as rows of their own.
"""

from __future__ import annotations

from array import array
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.positions import with_positions
from aerolake.session import staged

BLANK = " \t\n\v\f\r"
ROLES = "sua"
#: Faults of a turn; of several, the first counts.
SOUND, TRUNCATED, REPEATED, EMPTY = range(4)

#: What an edit costs. A turn that is cut off and stays costs one more.
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: States of the pattern: nothing yet, after system, after user, after assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
NEXT = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
ENDS = (START, AFTER_ASSISTANT)
ROLE_OF = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


def edits(code: int | None, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn (none: after the last) in alphabetic order: initial, turns read, next state, cost."""
    after = NEXT[state]
    insert = ("I", 0, after, INSERT)
    if code is None:
        return [insert]
    role, fault = divmod(code, 4)
    found = [("D", 1, state, DELETE), insert]
    if fault < REPEATED:
        if role < 3 and (ROLES[role] == ROLE_OF[after][0] or (role == 0 and state == START)):
            found.append(("K", 1, after if role else AFTER_SYSTEM, fault * CUT_OFF))
        found.append(("R", 1, after, RELABEL + fault * CUT_OFF))
    return found


FORWARD = {code: [edits(code, state) for state in STATES] for code in [*range(16), None]}
#: The same edits by the state that they lead to: (turns read, state before, cost).
BACKWARD = {code: [[(read, before, cost) for before in STATES for _, read, after, cost in FORWARD[code][before] if after == state] for state in STATES]
            for code in FORWARD}


def cheapest_edits(codes: list[int]) -> tuple[int, str]:
    """Least cost, and the first in the alphabet of the edits with that cost."""
    n = len(codes)
    at = [*codes, None]
    far = 1 << 60
    # Distances from the start and to an end, by 4 * turns read + state.
    ahead, behind = array("q", [far]) * (4 * n + 4), array("q", [far]) * (4 * n + 4)
    done_ahead, done_behind = bytearray(4 * n + 4), bytearray(4 * n + 4)
    ahead[START] = 0
    heap_ahead, heap_behind = [(0, START)], []
    for end in ENDS:
        behind[4 * n + end] = 0
        heappush(heap_behind, (0, 4 * n + end))
    best = far

    def before(node: int):
        i, state = divmod(node, 4)
        if i:
            for read, other, cost in BACKWARD[at[i - 1]][state]:
                if read:
                    yield node - 4 - state + other, cost
        for read, other, cost in BACKWARD[None][state]:
            yield node - state + other, cost

    while heap_ahead and heap_behind and heap_ahead[0][0] + heap_behind[0][0] <= best:
        if heap_ahead[0][0] <= heap_behind[0][0]:
            cost, node = heappop(heap_ahead)
            if done_ahead[node]:
                continue
            done_ahead[node] = 1
            i, state = divmod(node, 4)
            steps = [(4 * (i + read) + after, more) for _, read, after, more in FORWARD[at[i]][state]]
            own, other, heap = ahead, behind, heap_ahead
        else:
            cost, node = heappop(heap_behind)
            if done_behind[node]:
                continue
            done_behind[node] = 1
            steps = before(node)
            own, other, heap = behind, ahead, heap_behind
        best = min(best, cost + other[node])
        for there, more in steps:
            if cost + more < own[there]:
                own[there] = cost + more
                heappush(heap, (cost + more, there))

    # Nodes settled from the start that lie on a cheapest path: go back from the crossings.
    useful = bytearray(4 * n + 4)
    waiting = []
    for node in range(4 * n + 4):
        if done_ahead[node]:
            i, state = divmod(node, 4)
            if any(done_behind[there := 4 * (i + read) + after] and ahead[node] + more + behind[there] == best for _, read, after, more in FORWARD[at[i]][state]) \
                    or ahead[node] + behind[node] == best:
                useful[node] = 1
                waiting.append(node)
    while waiting:
        node = waiting.pop()
        for there, more in before(node):
            if done_ahead[there] and not useful[there] and ahead[there] + more == ahead[node]:
                useful[there] = 1
                waiting.append(there)

    audit, node, cost = [], START, 0
    while not (node >= 4 * n and node - 4 * n in ENDS and cost == best):
        i, state = divmod(node, 4)
        for initial, read, after, more in FORWARD[at[i]][state]:
            there = 4 * (i + read) + after
            if (done_behind[there] and cost + more + behind[there] == best) or (useful[there] and cost + more == ahead[there]):
                break
        audit.append(initial)
        node, cost = there, cost + more
    return best, "".join(audit)


def repaired_rows(codes: list[int], audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn after the edits: the turn that it comes from (none: inserted), and its new role (none: as it was)."""
    sources, roles, i, state = [], [], 0, START
    for initial in audit:
        read, state = next((read, after) for e, read, after, _ in FORWARD[codes[i] if i < len(codes) else None][state] if e == initial)
        if initial != "D":
            sources.append(i if read else None)
            roles.append(None if initial == "K" else ROLE_OF[state])
        i += read
    return sources, roles


PLAN = pa.struct([("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()),
                  ("audit", pa.string()), ("sources", pa.list_(pa.int64())), ("roles", pa.list_(pa.string()))])
PLAN_DDL = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, sources array<long>, roles array<string>"


def _plan(turns: pa.Array) -> pa.Array:
    plans = []
    for text in turns.to_pylist():
        codes = [int(c, 16) for c in text]
        cost, audit = cheapest_edits(codes)
        sources, roles = repaired_rows(codes, audit)
        faults = [c % 4 for c in codes]
        initials = [(ROLES + "?")[c // 4] for c in codes]
        plans.append({"blank": faults.count(EMPTY), "duplicate": faults.count(REPEATED), "truncated": faults.count(TRUNCATED),
                      "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                      "cost": cost, "audit": audit, "sources": sources, "roles": roles})
    return pa.array(plans, PLAN)


#: Turns whose characters are joined before they meet the rest of their conversation.
PIECE = 4096


def _joined(order: str, text: str):
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "")


def _numbered(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation's order, without its text: position, conv_id, turn, said (digest of role and text), code."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(BLANK)), F.lit(1))
    fault = F.when(last == "", EMPTY).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    facts = turns.select("conv_id", "turn", role.alias("role"), F.left(text, F.lit(64)).alias("head"), said().alias("said"),
                         F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.left(role, F.lit(1))), F.lit(0)).alias("known"), fault.alias("fault"))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("head"), F.asc("said")]
    placed = with_positions(facts, order)
    firsts = placed.groupBy("conv_id", "said").agg(F.min("position").alias("first")).select(F.col("first").alias("position"), F.lit(True).alias("new"))
    fault = F.when((F.col("fault") != EMPTY) & F.col("new").isNull(), REPEATED).otherwise(F.col("fault"))
    role = F.when(F.col("known") == 0, 3).otherwise(F.col("known") - 1)
    return placed.join(firsts, "position", "left").select("position", "conv_id", "turn", "said", F.lower(F.hex((role * 4 + fault).cast("long"))).alias("code"))


def said():
    """Digest of a turn's role and text; nulls count as empty."""
    role = F.coalesce("role", F.lit(""))
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce("text", F.lit(""))), 256)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns a report with a row for each conversation, and the repaired turns.

    turns has conv_id, turn, role and text. A conversation's rows are ordered by
    turn, nulls first, then by role and text. A turn is blank without a character
    other than white space, duplicate if an earlier one has its role and text, or
    truncated if its last such character is not one of `.!?`. Null roles and texts
    count as empty; rows without conv_id are one conversation. Other columns play no part.

    The report: conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles do not follow each other), cost, and audit, the initials of the edits
    Keep, Relabel, Delete and Insert. The repaired turns: conv_id, place, role, text.
    """
    numbered = staged(_numbered(turns), "numbered-turns")
    piece = F.expr(f"position div {PIECE}")
    pieces = numbered.groupBy("conv_id", piece.alias("piece")).agg(_joined("position", "code").alias("codes"), F.min("position").alias("start"))
    whole = pieces.groupBy("conv_id").agg(_joined("piece", "codes").alias("codes"), F.min("start").alias("start"))
    plans = staged(whole.select("conv_id", "start", F.arrow_udf(_plan, PLAN_DDL)("codes").alias("plan")), "repair-plans")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = numbered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps")).withColumnRenamed("conv_id", "same")
    report = plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("same"))).select(
        "conv_id", "gaps", *[f"plan.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")])

    after = plans.select("conv_id", "start", F.posexplode(F.arrays_zip("plan.sources", "plan.roles")).alias("place", "turn"))
    after = after.select("conv_id", "place", F.col("turn.roles").alias("new_role"), (F.col("start") + F.col("turn.sources")).alias("position"))
    inserted = after.where("position is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = after.where("position is not null").join(numbered.select("position", "said"), "position")
    # Of the turns that say the same, only one is kept, so role and text tell which text belongs to a kept turn.
    texts = turns.select(F.col("conv_id").alias("same"), "role", "text", said().alias("said")).dropDuplicates(["same", "said"])
    kept = kept.join(texts, (kept["said"] == texts["said"]) & kept["conv_id"].eqNullSafe(texts["same"]))
    kept = kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    return report, kept.unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines `role:text`: conv_id, sha256.

    The texts of a conversation stream through one task in order, as a digest needs them; none are held.
    """
    def digests(batches):
        current, state = None, None
        for batch in batches:
            found = []
            for name, line in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "line")), strict=True):
                if state is not None and name == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        found.append((current, state.hexdigest()))
                    current, state = name, sha256()
                state.update(line.encode())
            yield rows(found)
        if state is not None:
            yield rows([(current, state.hexdigest())])

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([d for _, d in found], pa.string())], ["conv_id", "sha256"])

    lines = turns.select(F.col("conv_id").cast("long"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digests, "conv_id long, sha256 string")
