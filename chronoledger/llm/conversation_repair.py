"""Repair of conversations whose turns are missing, repeated, cut short or under a wrong role.

A usable conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  A conversation is turned into one by edits, each
named by its initial: Keep a turn (free), Rerole it to user or assistant (1),
Delete it (2) or Insert an empty turn (5).  Blank and repeated turns must go, and
a turn that ends in mid-sentence costs 5 more if it stays.  The cheapest edits
are taken; among equally cheap ones, those whose initials come first in ASCII order.

The edits are found by aligning the turns with the alternating roles, as
Wagner and Fischer do, for every length that they could have.  Counted from
their ends, targets of all lengths share one table: a cell holds the cheapest
way to turn the last turns into the last roles.  Pairing turns and roles one for
one gives a first solution, whose cost bounds how far better ones stray from
it (Ukkonen's band); only cells within this band are computed.  The targets that
cost least are then traced back, and their lists of edits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_SHORT_COST = 1, 2, 5, 5
USER, ASSISTANT = "user", "assistant"
LEGAL_PAIRS = {"su", "ua", "au"}

_BLANKS = " \t\n\x0b\x0c\r"
_FAR = 1 << 40
_SAVED = 256  # of so many rows of the table, one is kept; the others are computed again when needed
_AT_ONCE = 256  # conversations handled together
_RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


class Turn(NamedTuple):
    """What an alignment needs to know of a turn."""

    initial: str  # of its role
    must_go: bool
    cut_short: bool


class _Row(NamedTuple):
    """Costs for ``first`` roles to come and more."""

    first: int
    costs: np.ndarray

    def at(self, n: int) -> int:
        return int(self.costs[n - self.first]) if 0 <= n - self.first < len(self.costs) else _FAR

    def between(self, first: int, last: int) -> np.ndarray:
        out = np.full(last - first + 1, _FAR)
        low, high = max(first, self.first), min(last + 1, self.first + len(self.costs))
        if low < high:
            out[low - first : high - first] = self.costs[low - self.first : high - self.first]
        return out


def _one_for_one(turns: list[Turn]) -> int:
    """The cost of a simple solution: turns that may stay become user and assistant in order."""
    staying = [t for t in turns if not t.must_go]
    best = len(staying) * DELETE_COST
    for skip in {0, int(bool(staying) and staying[0].initial == "s")}:
        pairs = staying[skip : len(staying) - (len(staying) - skip) % 2]
        cost = sum((t.initial != "ua"[i % 2]) * REROLE_COST for i, t in enumerate(pairs)) + (len(staying) - skip - len(pairs)) * DELETE_COST
        cost += sum(t.cut_short for t in staying[:skip] + pairs) * CUT_SHORT_COST
        if pairs:
            best = min(best, cost)
    return best


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of edits that give a usable conversation, and their initials in order."""
    n = len(turns)
    slack = _one_for_one(turns)  # beyond the turns that must go
    staying = [*accumulate((not t.must_go for t in reversed(turns)), initial=0)][::-1]

    def band(i: int) -> tuple[int, int]:
        return max(staying[i] - slack // DELETE_COST, 0), staying[i] + slack // INSERT_COST

    def above(i: int, below: _Row) -> _Row:
        """Costs of the turns from ``i`` on, given those from ``i + 1`` on."""
        first, last = band(i)
        to_come, turn = np.arange(first, last + 1), turns[i]
        costs = below.between(first, last) + DELETE_COST
        if not turn.must_go:
            # The last role is an assistant's, so an even number to come starts with a user.
            other = np.where(to_come % 2 == 0, turn.initial != "u", turn.initial != "a") * REROLE_COST
            costs = np.minimum(costs, below.between(first - 1, last - 1) + other + turn.cut_short * CUT_SHORT_COST)
        return _Row(first, np.minimum.accumulate(costs - to_come * INSERT_COST) + to_come * INSERT_COST)

    first, last = band(n)
    row = _Row(first, np.arange(first, last + 1) * INSERT_COST)
    saved, targets = {n: row}, []  # targets: cost, next turn, roles to come, edits so far

    def add_targets(i: int, row: _Row, least: int, cost: int, edits: str) -> None:
        even = max(row.first + row.first % 2, least)
        costs = row.costs[even - row.first :: 2] + cost
        if len(costs):
            found = int(costs.min())
            if not targets or found <= targets[0][0]:
                if targets and found < targets[0][0]:
                    targets.clear()
                targets.extend((found, i, even + 2 * int(k), edits) for k in np.flatnonzero(costs == found))

    for i in reversed(range(n)):
        if turns[i].initial == "s" and not turns[i].must_go:
            # A system turn can only come first, so all turns before it go.
            add_targets(i + 1, row, 2, i * DELETE_COST + turns[i].cut_short * CUT_SHORT_COST, DELETE * i + KEEP)
        row = above(i, row)
        if i % _SAVED == 0:
            saved[i] = row
    add_targets(0, row, 0, 0, "")

    traces = [[i, to_come, [edits]] for _, i, to_come, edits in targets]
    for start in range(0, n, _SAVED):
        end = min(start + _SAVED, n)
        rows = [saved[end]]
        for i in reversed(range(start, end)):
            rows.append(above(i, rows[-1]))
        rows.reverse()
        for trace in traces:
            i, to_come, edits = trace
            while i < end:
                cost = rows[i - start].at(to_come)
                if rows[i + 1 - start].at(to_come) + DELETE_COST == cost:
                    edits.append(DELETE)
                    i += 1
                elif rows[i - start].at(to_come - 1) + INSERT_COST == cost:
                    edits.append(INSERT)
                    to_come -= 1
                else:
                    edits.append(KEEP if turns[i].initial == "ua"[to_come % 2] else REROLE)
                    i, to_come = i + 1, to_come - 1
            trace[:2] = i, to_come
    return targets[0][0], min("".join(edits) + INSERT * to_come for _, to_come, edits in traces)


def edited(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The roles and texts that remain after the edits."""
    out, rest, due = [], iter(turns), USER
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        out.append({"role": role if edit == KEEP else due, "text": text})
        if not (edit == KEEP and role[:1] == "s"):
            due = ASSISTANT if due == USER else USER
    return out


def repaired(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, edits and remaining turns of one conversation."""
    faults, seen, known = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for role, text in turns:
        end = text.rstrip(_BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        known.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    given = {x for x in numbers if x is not None}
    cost, audit = cheapest_edits(known)
    return {
        "gaps": max(given) - min(given) + 1 - len(given) if given else 0, **faults,
        "illegal": sum(a.initial + b.initial not in LEGAL_PAIRS for a, b in zip(known, known[1:])),
        "cost": cost, "audit": audit, "repaired": edited(turns, audit),
    }


def repair_conversations(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Each conversation with its faults and its repaired turns.

    ``turns`` is an array of structs with ``turn`` (a number), ``role`` and
    ``text``, in order.  Returns ``key`` and

    * ``gaps``: numbers missing between the lowest and the highest turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no visible
      character, role and text seen earlier, or no full stop, ``!`` or ``?`` at the end;
    * ``illegal``: neighbours other than system-user, user-assistant and assistant-user;
    * ``cost`` and ``audit``: the cheapest edits; ``repaired``: the turns that they give.

    Null roles and texts count as empty, null numbers are ignored.  A null or
    empty array gives zeros and no turns; an empty table gives an empty result.
    Time grows with a conversation's length times the cost of its repair; memory
    holds a few hundred rows of the table at most.  Other columns are left out.
    """
    kind = next(f.dataType.simpleString() for f in conversations.schema if f.name == key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _AT_ONCE):
                batch = whole.slice(start, _AT_ONCE)
                found = []
                for given in batch.column(1).to_pylist():
                    given = given or []
                    found.append(repaired([t["turn"] for t in given], [(t["role"] or "", t["text"] or "") for t in given]))
                result = pa.RecordBatch.from_pylist(found, schema=_SCHEMA)
                yield pa.RecordBatch.from_arrays([batch.column(0), *result.columns], [key, *_SCHEMA.names])

    return conversations.select(key, turns).mapInArrow(run, f"`{key}` {kind}, {_RESULT}")


_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
