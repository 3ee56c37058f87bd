"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

import hashlib
import heapq
import random

from ledgerlake.llm.conversation_repair import (
    block_costs,
    block_turns,
    block_exits,
    checkpoint_costs,
    entry_states,
    repair_conversations,
    transcript_digests,
)

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def fault(row, earlier):
    role, text = row
    if not text.strip(WHITE):
        return "blank"
    if row in earlier:
        return "duplicate"
    return "" if text.rstrip(WHITE)[-1] in ".!?" else "truncated"


def legal(roles: str, whole: bool) -> bool:
    """Whether roles are, or may go on to, an optional s and pairs of u and a."""
    pairs = roles.removeprefix("s")
    good = all(role == "ua"[at % 2] for at, role in enumerate(pairs))
    return good and (not whole or roles == "" or (len(pairs) > 1 and len(pairs) % 2 == 0))


def cheapest(rows):
    """(cost, edits, roles) by trying edits in order of cost, then of their letters."""
    faults = [fault(row, rows[:at]) for at, row in enumerate(rows)]
    queue = [(0, "", "", 0)]
    while queue:
        cost, edits, roles, at = heapq.heappop(queue)
        if at == len(rows) and legal(roles, True):
            return cost, edits, roles
        steps = [(2, "I", role, at) for role in "ua"]
        if at < len(rows):
            steps.append((3, "D", "", at + 1))
            if faults[at] in ("", "truncated"):
                cut = faults[at] == "truncated"
                steps += [(cut, "K", rows[at][0][:1] or "?", at + 1), *[(2 + cut, "R", role, at + 1) for role in "ua"]]
        for more, edit, role, to in steps:
            if legal(roles + role, False):
                heapq.heappush(queue, (cost + more, edits + edit, roles + role, to))


def expected(rows):
    faults = [fault(row, rows[:at]) for at, row in enumerate(rows)]
    cost, edits, roles = cheapest(rows)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    left, sources, places = [], iter(rows), iter(roles)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(sources)
        if edit != "D":
            now = next(places)
            left.append((role if edit == "K" else {"u": "user", "a": "assistant"}[now]) + ":" + text)
    digest = hashlib.sha256("\n".join(left).encode()).hexdigest()
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (*counts, sum(pair not in ("su", "ua", "au") for pair in pairs), cost, edits, digest)


def test_repairs_match_a_search_over_all_edits(spark):
    draw, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(draw.randint(1, 6)):
            role = draw.choice(["user", "user", "assistant", "assistant", "system", "tool", ""])
            rows.append((conv, turn, role, draw.choice(["Hi.", "Yes!", "Well", " ", f"Number {turn}?", f"é {turn}"])))
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = {row[0]: row[1] for row in transcript_digests(repair.turns().where("edit <> 'D'")).collect()}
    nothing = hashlib.sha256().hexdigest()
    for row in repair.summary().collect():
        own = [(role, text) for conv, _, role, text in rows if conv == row["conv_id"]]
        assert (*row[2:], digests.get(row["conv_id"], nothing)) == expected(own), own


def test_blocks_give_what_one_block_gives():
    draw = random.Random(1)
    for n in (1, 2, 9, 50, 400):
        letters = "".join(draw.choices("suaoSUAO013", k=n))
        for size in (1, 3, 20, 1000):
            blocks = [letters[at : at + size] for at in range(0, n, size)]
            costs = checkpoint_costs([block_costs(block) for block in blocks])
            given = [(block, after, after is costs[-1]) for block, after in zip(blocks, costs[1:])]
            states = entry_states([block_exits(*one) for one in given])
            edits = "".join(edit for one, state in zip(given, states) for _, edit, _ in block_turns(*one, state))
            if size == 1:
                least = (costs[0][0], edits)
            assert (costs[0][0], edits) == least


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "Hello."), (None, None, None, None),
        (1, 5, "user", "A."), (1, 9, "assistant", "B."), (1, 9, "assistant", "B."), (1, None, "user", "x" * 200_000 + "."),
        (2, None, "", ""),
    ]
    turns = spark.createDataFrame([(*row, "place", at) for at, row in enumerate(rows)], f"{SCHEMA}, step string, extra int")
    repair = repair_conversations(turns)
    found = {row["conv_id"]: tuple(row)[1:] for row in repair.summary().collect()}
    assert found == {None: (0, 1, 0, 0, 1, 5, "DKI"), 1: (3, 0, 1, 0, 2, 5, "KIKKD"), 2: (0, 1, 0, 0, 0, 3, "D")}
    kept = repair.turns().where("conv_id = 1").orderBy("step").collect()
    assert [row["extra"] for row in kept[:3]] == [5, None, 2] and {row["extra"] for row in kept[3:]} == {3, 4}
    assert repair_conversations(turns.limit(0)).summary().collect() == []
