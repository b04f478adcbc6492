"""Cheapest repair of conversations whose turns got lost, doubled, emptied or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. A repair goes through a lattice whose nodes are a row number and the
speaker before it, and whose arcs are the edits:

======  ==================================================  ====
Letter  Edit                                                Cost
======  ==================================================  ====
D       delete the row (blank and repeated rows must go)    4
I       insert an empty turn of the user or the assistant   3
K       keep the row                                        0
R       give the row to the user or the assistant           3
======  ==================================================  ====

Keeping or reassigning a truncated row costs 3 more. The cheapest way is found by an auction:
every node has a price, a path grows along arcs that its prices pay for exactly, and shrinks
back after raising the price of a node where no arc does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\v\f\r"
SPEAKERS = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
# Who may speak next; "" is the start. A conversation may end where it starts or after the assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
DELETE, INSERT, REASSIGN, TRUNCATED = 4, 3, 3, 3
BATCH_BYTES = 8 << 20

SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, turns array<struct<role: string, text: string>>")


@lru_cache(maxsize=None)
def arcs(initial: str, fault: str, before: str) -> list[tuple[str, int, int, str]]:
    """Edits of a row after a given speaker: letter, cost, rows used up and the new last speaker, by letter."""
    own = next(x for x in NEXT[before] if x in SPEAKERS)
    found = [("D", DELETE, 1, before), ("I", INSERT, 0, own)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        if initial in NEXT[before]:
            found.append(("K", more, 1, initial))
        found.append(("R", REASSIGN + more, 1, own))
    return found


def prices(rows: tuple[tuple[str, str], ...]) -> list[dict[str, int]]:
    """The cost from every node to the end, by auctions that start from ever earlier rows.

    Nodes that an auction has reached the end from keep their price, so a later path stops there.
    A row's prices start from the lowest of the next row, which no arc undercuts, so few raises are left.
    """
    after = dict.fromkeys(NEXT, 0)
    found = []
    for at in range(len(rows), -1, -1):
        price, settled = dict.fromkeys(NEXT, min(after.values())), {x for x in ENDS if at == len(rows)}
        for origin in NEXT:
            path = [origin]
            while path[-1] not in settled:
                here = path[-1]
                ways = arcs(*rows[at], here) if at < len(rows) else [w for w in arcs("", "blank", here) if not w[2]]
                least, used, to = min((cost + (after if used else price)[to], used, to) for _, cost, used, to in ways)
                if price[here] < least:
                    price[here] = least
                    if len(path) > 1:
                        path.pop()
                elif used:
                    break
                else:
                    path.append(to)
            settled.update(path)
        found.append(price)
        after = price
    return found[::-1]


def cheapest(rows: tuple[tuple[str, str], ...]) -> tuple[int, str, tuple[tuple[int | None, str | None], ...]]:
    """Cost, letters and result of the cheapest repair, the first in order of letters if there are several.

    ``rows`` holds the first letter of each role and the row's fault. The result lists
    the row number (none if inserted) and the new role (none if it stays) of every turn.
    """
    price = prices(rows)
    at, before, letters, turns = 0, "", [], []
    while at < len(rows) or before not in ENDS:
        ways = arcs(*rows[at], before) if at < len(rows) else arcs("", "blank", before)[1:]
        letter, _, used, to = next(w for w in ways if w[1] + price[at + w[2]][w[3]] == price[at][before])
        if letter != "D":
            turns.append((at if used else None, None if letter == "K" else SPEAKERS[to]))
        letters.append(letter)
        at, before = at + used, to
    return price[0][""], "".join(letters), tuple(turns)


cheapest_short = lru_cache(maxsize=1 << 14)(cheapest)


def repaired(conv_id: int | None, rows: Iterable[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation, given its turns in order."""
    numbers, roles, texts, marks, seen = set(), [], [], [], set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    for number, role, text in rows:
        body = text.rstrip(BLANK)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else "")
        counts[fault] += 1
        seen.add((role, text))
        numbers.add(number)
        roles.append(role)
        texts.append(text)
        marks.append((role[:1], fault))
    numbers.discard(None)
    cost, audit, turns = (cheapest_short if len(marks) <= 32 else cheapest)(tuple(marks))
    return {
        "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": counts["blank"], "duplicate": counts["duplicate"], "truncated": counts["truncated"],
        "illegal": sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in zip(marks, marks[1:])), "cost": cost, "audit": audit,
        "turns": [{"role": role or roles[row], "text": "" if row is None else texts[row]} for row, role in turns]}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with its edits and repaired turns.

    Turns are taken by ``turn``, nulls first, then by role and text. Each row has one fault at
    most: ``blank``, ``duplicate`` (role and text stood before) or ``truncated`` (no full stop,
    question or exclamation mark at the end). ``gaps`` counts the missing turn numbers between
    the first and the last, ``illegal`` the neighbours who may not follow each other. ``audit`` has
    a letter for each edit and ``turns`` the roles and texts that result.

    A null role or text counts as one space, and rows without ``conv_id`` are one conversation.
    Other columns are ignored. Spark sorts the rows, on disk if need be, and a conversation of the
    result is one row, so only a single conversation has to fit into memory.
    """
    texts = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *texts)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in
                        ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found, size = [], 0
        for conv_id, group in groupby(turns, key=lambda row: row[0]):
            found.append(repaired(conv_id, (row[1:] for row in group)))
            size += 100 + sum(len(turn["text"]) for turn in found[-1]["turns"])
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    return ordered.mapInArrow(repair, SCHEMA)
