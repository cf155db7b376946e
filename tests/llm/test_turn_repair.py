"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from transitlake.llm.turn_repair import KINDS, cheapest_edits, repair_conversations, repair_summaries

FOLLOW = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(turns):
    """Cheapest edits of (role initial, must go, cut off) turns, as cost and letters, by a shortest path."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, k, last = heapq.heappop(heap)
        if k == len(turns) and last in ("", "a"):
            return cost, letters
        if (k, last) in seen:
            continue
        seen.add((k, last))
        heapq.heappush(heap, (cost + 3, letters + "I", k, FOLLOW[last]))
        if k == len(turns):
            continue
        role, gone, cut_off = turns[k]
        heapq.heappush(heap, (cost + 4, letters + "D", k + 1, last))
        if not gone:
            heapq.heappush(heap, (cost + 3 + 3 * cut_off, letters + "R", k + 1, FOLLOW[last]))
            if role == FOLLOW[last] or (role == "s" and last == ""):
                heapq.heappush(heap, (cost + 3 * cut_off, letters + "K", k + 1, role))


def test_edits_equal_a_search():
    rng = random.Random(2)
    for _ in range(1500):
        kinds = bytes(rng.choices(range(KINDS), [1, 1, 4, 4, 1, 1, 2, 2, 1], k=rng.randrange(14)))
        turns = [("suax"[(kind - 1) % 4], kind == 0, kind > 4) for kind in kinds]
        assert cheapest_edits(kinds)[0] == search(turns)[1]


def expected(turns):
    """The summary of one conversation, worked out turn by turn."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, judged, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        if fault:
            counts[fault] += 1
    cost, letters = search(judged)
    repaired, rest, last = [], iter(turns), ""
    for letter in letters:
        role, text = next(rest)[2:] if letter != "I" else ("", "")
        if letter != "D":
            role = role if letter == "K" else {"u": "user", "a": "assistant"}[FOLLOW[last]]
            last = role[:1]
            repaired.append(f"{role}:{text}")
    numbers = {t[1] for t in turns if t[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    return (gaps, *counts.values(), illegal, cost, letters, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    # Made-up chat turns with faults of every kind; turns repeat, and all columns have nulls.
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "Because", " \t", "", None, "Été. ", "So \n", "It is. But"]
    roles = ["user", "assistant", "system", "tool", "", None] + ["user", "assistant"] * 4
    return {
        k: [(rng.choice([*range(9), None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}.") for _ in range(rng.randrange(1, 12))]
        for k in range(300)
    } | {300: [(k, ("user", "assistant")[k % 2], f"Number {k}.") for k in range(15_000)]}


def test_summaries_equal_turn_by_turn_work(spark, conversations):
    rows = [(k, *turn, "extra") for k, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    got = repair_summaries(repair_conversations(turns), turns).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {k: expected(t) for k, t in conversations.items()}


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    edits = repair_conversations(turns.limit(0))
    assert edits.count() == 0
    (row,) = repair_summaries(edits, turns).collect()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_turns_alternate(spark, conversations):
    turns = spark.createDataFrame([(k, *t) for k, ts in conversations.items() for t in ts if k < 50], "conv_id long, turn long, role string, text string")
    kept = repair_conversations(turns).where("edit <> 'D'")
    for r in kept.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("step", "role"))).alias("turns")).collect():
        initials = "".join(t.role[0] for t in r.turns).removeprefix("s")
        assert initials and initials == "ua" * (len(initials) // 2)
