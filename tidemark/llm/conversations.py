"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of turn.

A sound conversation is an optional system message and then pairs of user and assistant messages. The
cheapest edits that make one are found by iterative deepening: a depth-first search tries edits in
alphabetical order within a cost bound, which is raised to the least cost that could still lead to the end.
What a failed state was found to need is kept and cuts off later visits. The first path that ends is
the cheapest, and the first in the alphabet among the cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import once, written
from tidemark.session import ship_package

#: What stands so far: nothing, a system message, a question, an answer.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
ENDS = frozenset({EMPTY, ANSWERED})
#: Where a kept message leads, by its role's initial.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: Messages that are searched at once; longer conversations are joined from such pieces.
PIECE = 64

SPACE = r"\\x20\\x09-\\x0D"
#: A message as one letter: x must go; else its role's initial (o for another role), in upper case if the text is cut off.
CODE = f"""case when not fresh or text is null or not text rlike '[^{SPACE}]' then 'x'
    else if(text rlike '[.!?][{SPACE}]*\\\\z', lower(initial), upper(initial)) end"""
FAULT = f"""case when text is null or not text rlike '[^{SPACE}]' then 'blank' when not fresh then 'duplicate'
    when not text rlike '[.!?][{SPACE}]*\\\\z' then 'truncated' end"""


def _moves(code: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edit, cost, messages used up and next state, in alphabetical order."""
    spoken = ANSWERED if state == ASKED else ASKED
    if code:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, spoken
    if code and code != "x":
        cut = CUT_OFF if code.isupper() else 0
        kept = KEPT.get((state, code.lower()))
        if kept:
            yield "K", cut, 1, kept
        yield "R", REROLE + cut, 1, spoken


@lru_cache(100_000)
def cheapest(codes: str, start: int, ends: frozenset[int]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from one state through all messages to one of ``ends``."""
    if EMPTY not in ends and ends <= {SYSTEM} and start != SYSTEM and (start != EMPTY or "s" not in codes.lower()) or (
            ends == {EMPTY} and start != EMPTY):
        return None
    needs = {}
    for i in range(len(codes), -1, -1):
        sure = 0 if i == len(codes) else DELETE if codes[i] == "x" else CUT_OFF if codes[i].isupper() else 0
        needs.update({(i, state): sure + (needs[i + 1, state] if i < len(codes) else 0) for state in range(4)})

    def descend(i: int, state: int, left: int) -> str | None:
        if i == len(codes) and state in ends:
            return ""
        least = None
        for edit, cost, used, after in _moves(codes[i:i + 1], state):
            if cost + needs[i + used, after] <= left:
                found = descend(i + used, after, left - cost)
                if found is not None:
                    return edit + found
            need = cost + needs[i + used, after]
            least = need if least is None else min(least, need)
        needs[i, state] = least
        return None

    while True:
        bound = needs[0, start]
        found = descend(0, start, bound)
        if found is not None:
            return bound, found


def edits(codes: str) -> str:
    """The cheapest edits of a whole conversation, first in the alphabet among equals.

    Pieces of a long one are searched between all states and joined from the last to the first.
    """
    pieces = [codes[i:i + PIECE] for i in range(0, len(codes), PIECE)] or [""]
    best = {EMPTY: cheapest(pieces[-1], EMPTY, ENDS)}
    if len(pieces) > 1:
        best = {state: cheapest(pieces[-1], state, ENDS) for state in range(4)}
    for piece in reversed(pieces[:-1]):
        ways = {start: [(way[0] + best[end][0], way[1] + best[end][1]) for end in range(4)
                        if (way := cheapest(piece, start, frozenset({end})))] for start in range(4)}
        best = {start: min(found) for start, found in ways.items()}
    return best[EMPTY][1]


def plan(codes: str) -> list[tuple[str, int | None, str | None]]:
    """Every edit with the message it is for, and the role that it gives."""
    out, state, at = [], EMPTY, 0
    for edit in edits(codes):
        spoken = ANSWERED if state == ASKED else ASKED
        role = {ASKED: "user", ANSWERED: "assistant"}[spoken] if edit in "IR" else None
        out.append((edit, None if edit == "I" else at, role))
        state = {"D": state, "K": KEPT.get((state, codes[at:at + 1].lower()))}.get(edit, spoken)
        at += edit != "I"
    return out


def repair_conversations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Every edit in order: conv_id, place, edit, fault, turn, old_role, role and text.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; they follow each other by turn, nulls first, equal turns
    by role and text. Faults: ``blank`` without a visible character, ``duplicate`` if role and text came before,
    ``truncated`` if the last visible character isn't one of ``.!?``. Edits: D deletes (3; a must for blank and duplicate
    messages), I inserts an empty message (2), K keeps, R gives the role user or assistant (2); a truncated message that stays costs 1. Null and
    empty roles fit nowhere. Messages without a conv_id form one conversation.

    Texts stay in place: the search takes one letter a message.
    """
    ship_package(spark)
    rows = messages.select("conv_id", "turn", "role", "text")
    laid = written(spark, rows.repartitionByRange("conv_id", "turn", "role", "text").sortWithinPartitions("conv_id", "turn", "role", "text")
                   .withColumn("at", F.monotonically_increasing_id()), "messages")
    first = laid.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("fresh"))
    coded = (laid.join(first, "at", "left").withColumn("fresh", F.col("fresh").isNotNull())
             .withColumn("initial", F.expr("if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o')"))
             .selectExpr("conv_id", "at", f"{CODE} as code", f"{FAULT} as fault"))
    planned = (coded.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "code", "fault"))).alias("m"))
               .withColumn("plan", once(F.udf(plan, "array<struct<edit: string, message: int, role: string>>", useArrow=True))(
                   F.expr("array_join(transform(m, x -> x.code), '')")))
               .selectExpr("conv_id", "m", "posexplode(plan) as (place, e)"))
    # An inserted message has no row of its own: a negative number, another for each, finds none.
    changes = planned.selectExpr("conv_id", "place", "e.edit", "get(m, e.message).fault as fault", "e.role as new_role",
                                 "coalesce(get(m, e.message).at, -1 - m[0].at - place) as at")
    return changes.join(laid.drop("conv_id"), "at", "left").selectExpr(
        "conv_id", "place", "edit", "fault", "turn", "role as old_role", "coalesce(new_role, role) as role", "if(edit = 'I', '', text) as text")


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
COSTS = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}


class _Summary:
    """What is kept of one conversation while its edits pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.first, self.last, self.before = conv_id, 0, None, None, None
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.audit, self.digest, self.begun = [], hashlib.sha256(), False

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            initial = (old_role or "")[:1]
            self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if fault:
                self.counts[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{chr(10) * self.begun}{role or ''}:{text or ''}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SUMMARY.split(", ")]
    current = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Summary(conv_id)
            current.add(*edit)
        yield _batch(names, done)
    if current:
        yield _batch(names, [current.row()])


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], names)


def repair_summaries(changes: DataFrame) -> DataFrame:
    """One row per repaired conversation: missing turns, faults, neighbours out of turn, cost, edits as a word and a
    digest of the repaired messages (``role:text``, a line each).

    A digest is made of a conversation's text in order, so one task reads it, but a batch at a time.
    """
    order = ["conv_id", "place"]
    return changes.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "edit", "fault", "turn", "old_role", "role", "text").mapInArrow(_summaries, SUMMARY)
