"""Repaired conversations against an exhaustive search; all turns here are made up."""

import heapq
import random

from tidewater.llm.conversation_repair import cheapest, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost string"
SOUND = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(rows):
    """Cheapest cost and its first letters, by trying all edits in order of cost, then of letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit
        own = SOUND[last][-1]
        heapq.heappush(heap, (cost + 3, audit + "I", at, own))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            if fault in ("", "truncated"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, own))
                if initial in SOUND[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, initial))


def test_cheapest_repair_matches_exhaustive_search():
    r = random.Random(2)
    for _ in range(400):
        rows = tuple((r.choice("suuaaax"), r.choice(["", "", "", "truncated", "blank", "duplicate"]))
                     for _ in range(r.randint(0, 6)))
        assert cheapest(rows)[:2] == search(rows), rows


def test_long_conversations_take_linear_time():
    cost, audit, turns = cheapest((("u", ""), ("a", "truncated"), ("u", "")) * 20_000)
    assert len(turns) % 2 == 0 and cost > 60_000 and len(audit) >= 60_000


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 5, "assistant", "Hello."),
        (2, None, "assistant", "No number."), (2, 3, None, None), (2, 4, "user", "cut o"),
        (None, 7, "user", "Who am I?"), (None, 9, "assistant", "Nobody. "), (3, 0, "user", " \n"),
    ]
    df = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA).repartition(4)
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert [(r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for _, r in sorted(got.items(), key=str)] == [
        (3, 0, 1, 0, 1), (0, 1, 0, 1, 2), (0, 1, 0, 0, 0), (1, 0, 0, 0, 0)]
    assert (got[1].cost, got[1].audit) == (4, "KKDK") and [t.role for t in got[1].turns] == ["system", "user", "assistant"]
    # An added user before "No number." and two deleted rows cost one less than deleting all three.
    assert (got[2].cost, got[2].audit) == (11, "IKDD") and [t.text for t in got[2].turns] == ["", "No number."]
    assert got[None].cost == 0 and got[3].turns == [] and got[3].audit == "D"
    assert repair_conversations(df.limit(0)).count() == 0
