"""Repair of conversations, against a search over all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import edits, repair_conversations, repair_summaries


def best_edits(codes: str) -> str:
    """Edits of the cheapest path, first in the alphabet, taken from a heap of all partial paths."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, path, at, roles = heapq.heappop(heap)
        if at == len(codes) and roles in ("", "a"):
            return path
        if (at, roles) in done:
            continue
        done.add((at, roles))
        due = "a" if roles == "u" else "u"
        heapq.heappush(heap, (cost + 2, path + "I", at, due))
        if at < len(codes):
            code, cut = codes[at], codes[at].isupper()
            heapq.heappush(heap, (cost + 3, path + "D", at + 1, roles))
            if code != "x":
                heapq.heappush(heap, (cost + 2 + cut, path + "R", at + 1, due))
                if code.lower() == due or code.lower() == "s" and roles == "":
                    heapq.heappush(heap, (cost + cut, path + "K", at + 1, code.lower()))


@pytest.mark.parametrize("piece", [64, 5, 1])
def test_edits_are_the_cheapest_and_first(monkeypatch, piece):
    """Whatever the size of the pieces that long conversations are cut into."""
    monkeypatch.setattr(conversations, "PIECE", piece)
    pick = random.Random(1)
    for length in [0, 1, 2, 3, 4] * 40 + [15, 40, 150]:
        codes = "".join(pick.choices("suaoxSUA", [1, 6, 6, 1, 3, 1, 2, 2], k=length))
        assert edits(codes) == best_edits(codes), codes


SCHEMA = "conv_id long, turn long, role string, text string, at long, place string, edit int"
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Who?"), (1, 2, "assistant", "Me."),
    (2, 0, "user", "Where?"), (2, 0, "user", "Where?"), (2, 3, "assistant", "Here"), (2, 4, "assistant", " \t\n"),
    (3, None, "user", "No turn."), (3, 5, None, "No role."), (3, 6, "assistant", None), (3, 7, "", "é!\n"),
    (None, 1, "user", "Lost."), (4, None, "assistant", None), (5, 1, "user", "long " * 200_000 + "?"), (5, 2, "assistant", "A.\n"),
]


def test_conversations_are_repaired(spark):
    rows = spark.createDataFrame([(*t, 1, "x", 2) for t in TURNS], SCHEMA)
    changes = repair_conversations(spark, rows)
    found = {r["conv_id"]: r for r in repair_summaries(changes).collect()}
    digest = lambda *messages: hashlib.sha256("\n".join(messages).encode()).hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Who?", "assistant:Me."))
    # The copy and the blank answer go; the cut answer stays for one.
    assert tuple(found[2])[1:] == (2, 1, 1, 1, 2, 7, "KDKD", digest("user:Where?", "assistant:Here"))
    # Of the two messages without a role, one becomes the answer.
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 3, 8, "KDDR", digest("user:No turn.", "assistant:é!\n"))
    assert found[None]["audit"] == "KI" and found[None]["repaired_sha256"] == digest("user:Lost.", "assistant:")
    assert tuple(found[4])[1:] == (0, 1, 0, 0, 0, 3, "D", digest())
    assert found[5]["audit"] == "KK" and found[5]["repaired_sha256"] == digest("user:" + "long " * 200_000 + "?", "assistant:A.\n")
    assert len(found) == 6


def test_long_conversation_and_empty_table(spark):
    """One conversation with most of the rows, whose faults lie in many pieces."""
    pick = random.Random(2)
    turns = [(9, i, pick.choice(["user", "assistant"]), f"Turn {i if i % 7 else 0}.", 1, "x", 2) for i in range(700)]
    found = repair_summaries(repair_conversations(spark, spark.createDataFrame(turns, SCHEMA))).collect()
    codes = "".join("x" if i and i % 7 == 0 and any(t[2:4] == turns[i][2:4] for t in turns[:i]) else turns[i][2][0] for i in range(700))
    assert [r["audit"] for r in found] == [best_edits(codes)]
    assert repair_summaries(repair_conversations(spark, spark.createDataFrame([], SCHEMA))).count() == 0
