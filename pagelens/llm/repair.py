"""Cheapest repairs of damaged conversations.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. Edits go through the turns in order:

====== ===== ==========================================================
letter cost  edit
====== ===== ==========================================================
``K``  0     keep the turn
``R``  2     give it the role user or assistant
``D``  3     delete it; blank and duplicate turns must go
``I``  2     insert an empty user or assistant turn
====== ===== ==========================================================

Every truncated turn that stays costs 1 more. Of equally cheap repairs the one
whose letters come first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelens._workers import ship_package
from pagelens.llm.common import SPACES, row_batches, row_type, stored, streamed_rows

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after the user or assistant turn that can follow; it is also the role that an edit has to give.
_FILLED = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {(_START, "s"): _SYSTEM} | {(s, "a" if s == _USER else "u"): to for s, to in enumerate(_FILLED)}
_NEVER = float("inf")
_FAULTS = row_type("gaps blank duplicate truncated illegal", "signature").fields
_PLANNED = row_type("cost", "signature audit")

#: For each grammar state, the cost from here to the end and the letter of the first edit.
Node = list[tuple[float, str]]


def _with_inserts(node: Node) -> Node:
    for _ in range(2):  # more inserts in a row only lead back to a state passed before
        node = [min(node[s], (node[_FILLED[s]][0] + 2, "I")) for s in range(4)]
    return node


_END = _with_inserts([(0, ""), (_NEVER, ""), (_NEVER, ""), (0, "")])


def node_before(mark: str, after: Node) -> Node:
    """The automaton node of a turn, given the node of all that follows it.

    ``mark`` is ``x`` for a turn that must go, else the initial of its role (``o``
    for others), as a capital if the turn is truncated. The candidates of a state
    start with different letters, so the first letters alone settle ties.
    """
    node, late = [], int(mark.isupper())
    for state in range(4):
        edits = [(after[state][0] + 3, "D")]
        if mark != "x":
            edits.append((after[_FILLED[state]][0] + 2 + late, "R"))
            if (to := _KEPT.get((state, mark.lower()))) is not None:
                edits.append((after[to][0] + late, "K"))
        node.append(min(edits))
    return _with_inserts(node)


def audits(signatures: Iterable[str]) -> Iterator[tuple[int, str, str]]:
    """The least cost of each signature, the signature, and the letters of its edits.

    Signatures that end alike share the nodes of their common end. In the order
    of the reversed signatures these nodes lie on one path, so each is computed
    once and only the path of the current signature is kept.
    """
    path, before = [_END], ""
    for signature in signatures:
        turned = signature[::-1]
        shared = 0
        for a, b in zip(before, turned):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :]
        for mark in turned[shared:]:
            path.append(node_before(mark, path[-1]))
        before = turned
        letters, state, left = [], _START, len(turned)
        while letter := path[left][state][1]:
            letters.append(letter)
            if letter == "K":
                state = _KEPT[state, turned[left - 1].lower()]
            elif letter != "D":
                state = _FILLED[state]
            left -= letter != "I"
        yield int(path[-1][_START][0]), signature, "".join(letters)


def edited(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role and text) after the edits of an audit."""
    turns, state = iter(turns), _START
    for letter in audit:
        role, text = next(turns) if letter != "I" else ("", "")
        if letter == "D":
            continue
        if letter == "K" and state == _START and role.startswith("s"):
            state = _SYSTEM
        else:
            state = _FILLED[state]
            role = role if letter == "K" else "user" if state == _USER else "assistant"
        yield role, text


def _turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    said = F.coalesce(F.col(text), F.lit(""))
    return turns.select(
        F.col(conv).alias("conv_id"),
        F.struct(  # sorts turns by number, then role and text
            F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.left(said, F.lit(64)).alias("head"), F.md5(said).alias("key")
        ).alias("place"),
        said.alias("text"),
    )


def _marks() -> tuple[Column, Column, Column]:
    """Whether a turn is blank, a duplicate, and truncated, as columns; only the first fault is set."""
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    same = Window.partitionBy("conv_id", "place.role", "place.key").orderBy("place")
    blank, again, cut = end == "", F.row_number().over(same) > 1, ~F.right(end, F.lit(1)).isin(".", "!", "?")
    return blank, ~blank & again, ~blank & ~again & cut


def _signed(conv_id, turns: Iterable[tuple]) -> tuple:
    """Counts of one conversation's faults, and its signature: one mark a turn."""
    blank = duplicate = truncated = illegal = numbers = 0
    first = last = before = None
    marks = []
    for _, turn, initial, fault in turns:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        blank, duplicate, truncated = blank + (fault == 1), duplicate + (fault == 2), truncated + (fault == 3)
        mark = initial if initial in ("s", "u", "a") else "o"
        marks.append("x" if fault in (1, 2) else mark.upper() if fault == 3 else mark)
        before = initial
    return conv_id, last - first + 1 - numbers if numbers else 0, blank, duplicate, truncated, illegal, "".join(marks)


def plan_repairs(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and
    the last; the number of turns whose first fault is ``blank`` (no word),
    ``duplicate`` (role and text seen earlier) or ``truncated`` (ends without
    ``.``, ``!`` or ``?``); ``illegal``, the neighbours whose roles can't follow
    each other; ``cost``; and ``audit``, one letter for each edit.

    Turns run by number, those without one first, then by role and text. Null
    roles and texts are empty. Rows without a conversation id form one
    conversation. Other columns are ignored, whatever their names.

    Only one mark a turn is needed to plan. Equal signatures are planned once;
    they are spread over tasks by their ends, so that signatures which end alike
    meet and share that work. A conversation passes through one task as a
    stream of small rows.
    """
    ship_package()
    blank, duplicate, truncated = _marks()
    rows = _turns(turns, conv, turn, role, text).repartition("conv_id")
    fault = F.when(blank, 1).when(duplicate, 2).when(truncated, 3).otherwise(0)
    small = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "place")
    small = small.select("conv_id", "place.turn", F.left("place.role", F.lit(1)).alias("initial"), "fault")
    signed = StructType([rows.schema["conv_id"], *_FAULTS])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches((_signed(c, own) for c, own in groupby(streamed_rows(batches), key=itemgetter(0))), signed)

    conversations = stored(small.mapInArrow(sign, signed), "conversation_signatures")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(audits(s for s, in streamed_rows(batches)), _PLANNED)

    by_end = F.reverse("signature")
    signatures = conversations.select("signature").distinct().repartitionByRange(by_end).sortWithinPartitions(by_end)
    return conversations.join(signatures.mapInArrow(plan, _PLANNED), "signature").drop("signature")


def _applied(turns: DataFrame, plans: DataFrame, result: StructType, answer) -> DataFrame:
    """Streams every conversation's plan and then its turns to ``answer``."""
    ship_package()
    plan = F.struct(*[c for c in plans.columns if c != "conv_id"])
    heads = plans.select("conv_id", plan.alias("plan"))
    both = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    both = both.select("conv_id", "plan", "place.role", "text")  # a plan has no place and so comes first

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers() -> Iterator[tuple]:
            for conv_id, rows in groupby(streamed_rows(batches), key=itemgetter(0)):
                plan = next(rows)[1]
                yield from answer(conv_id, plan, edited(((role, text) for _, _, role, text in rows), plan["audit"]))

        return row_batches(answers(), result, 512)

    return both.mapInArrow(apply, result)


def repair_turns(turns: DataFrame, plans: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` counted from 0, ``role`` and ``text``.

    ``plans`` comes from :func:`plan_repairs` over the same turns. A conversation
    of which nothing is left has no rows.
    """
    rows = _turns(turns, conv, turn, role, text)
    result = StructType([rows.schema["conv_id"], *row_type("turn", "role text")])
    return _applied(rows, plans, result, lambda c, plan, left: ((c, i, *t) for i, t in enumerate(left)))


def repair_digests(turns: DataFrame, plans: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``plans`` with ``repaired_sha256``: the SHA-256 of each repaired conversation.

    It covers ``role:text`` of the turns, joined by line ends, and is taken turn
    by turn, so a conversation's text is never in memory as a whole.
    """
    rows = _turns(turns, conv, turn, role, text)
    names = [c for c in plans.columns if c != "conv_id"]
    result = StructType([plans.schema["conv_id"], *(plans.schema[name] for name in names), *row_type("", "repaired_sha256")])

    def digest(conv_id, plan: dict, left: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        seen, between = hashlib.sha256(), ""
        for role, text in left:
            seen.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conv_id, *(plan[name] for name in names), seen.hexdigest()

    return _applied(rows, plans, result, digest)
