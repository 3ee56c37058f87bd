"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Rows are kept, given another role or
deleted, and turns without text are inserted.  The cheapest edits come from a
dynamic program over the rows of a conversation, last to first, whose state is
the role that came before.  Its costs are stored only at checkpoints, one for
about every square root of the conversation's rows.  Walking forward, the
costs between two checkpoints are computed again to choose the edits.  Blocks
between checkpoints are independent tasks, so no task holds a whole
conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import numbered, packed_rows, stored, with_columns

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# States: nothing yet, after system, after user, after assistant.  A conversation may end in the first and the last.
STATES = range(4)
AFTER = {"s": 1, "u": 2, "a": 3}
NEXT_ROLE = ("u", "u", "a", "u")
NEVER = 1 << 40
END = (0, 2 * INSERT, INSERT, 0)

# A row as one letter: the initial of its role ("o" for any other), a capital if the text is cut off; digits must go.
LETTERS = "suao"
FORBIDDEN = "0123"

WHITE = " \t\n\x0b\x0c\r"


def row_options(letter: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of the ways to treat a row, except for insertions before it."""
    options = [("D", DELETE, state)]
    if letter in FORBIDDEN:
        return options
    cut, role = TRUNCATED if letter.isupper() else 0, letter.lower()
    if role == NEXT_ROLE[state] or (role == "s" and state == 0):
        options.append(("K", cut, AFTER[role]))
    return [*options, ("R", REROLE + cut, AFTER[NEXT_ROLE[state]])]


def costs_before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state to the end, given the same after the row."""
    costs = [min(cost + after[to] for _, cost, to in row_options(letter, state)) for state in STATES]
    for _ in range(2):
        costs = [min(costs[state], INSERT + costs[AFTER[NEXT_ROLE[state]]]) for state in STATES]
    return tuple(min(cost, NEVER) for cost in costs)


@lru_cache(100_000)
def block_costs(letters: str) -> list[int]:
    """Least cost from each state before a block to each state after it, one row of four after another."""
    to = [tuple(0 if state == end else NEVER for state in STATES) for end in STATES]
    for letter in reversed(letters):
        to = [costs_before(letter, after) for after in to]
    return [to[end][state] for state in STATES for end in STATES]


def checkpoint_costs(blocks: list[list[int]]) -> list[list[int]]:
    """Least cost from each state to the end of the conversation, before the first block and after every one."""
    costs = [list(END)]
    for block in reversed(blocks):
        costs.append([min(block[4 * state + end] + costs[-1][end] for end in STATES) for state in STATES])
    return costs[::-1]


@lru_cache(100_000)
def block_edits(letters: str, after: tuple[int, ...], last: bool) -> list[tuple[str, str, int]]:
    """For each state before a block: its edits, the role initial each leaves ("-" if none), the state after it.

    Of the cheapest edits, the least in ASCII order are chosen.  ``after`` are
    the costs at the checkpoint behind the block.
    """
    costs = [after]
    for letter in reversed(letters):
        costs.append(costs_before(letter, costs[-1]))
    costs.reverse()
    found = []
    for state in STATES:
        edits, roles, at = [], [], 0
        while at < len(letters) or (last and costs[at][state]):
            options = [("I", INSERT, AFTER[NEXT_ROLE[state]], at)]
            if at < len(letters):
                options += [(edit, cost, to, at + 1) for edit, cost, to in row_options(letters[at], state)]
            edit, _, state, at = min(x for x in options if x[1] + costs[x[3]][x[2]] == costs[at][state])
            edits.append(edit)
            roles.append("-" if edit == "D" else "-sua"[state])
        found.append(("".join(edits), "".join(roles), state))
    return found


def block_exits(letters: str, after: list[int], last: bool) -> list[int]:
    """The state after a block for each state before it."""
    return [state for _, _, state in block_edits(letters, tuple(after), last)]


def entry_states(exits: list[list[int]]) -> list[int]:
    """The state before each block of a conversation."""
    states = [0]
    for block in exits[:-1]:
        states.append(block[states[-1]])
    return states


def block_turns(letters: str, after: list[int], last: bool, state: int) -> list[tuple[int | None, str, str]]:
    """(row of the block, edit, role initial) of every edit in order; inserted turns have no row."""
    edits, roles, _ = block_edits(letters, tuple(after), last)[state]
    rows = iter(range(len(letters)))
    return [(None if edit == "I" else next(rows), edit, role) for edit, role in zip(edits, roles)]


class Repair:
    """What was found in conversations and what was done about it."""

    def __init__(self, turns: DataFrame):
        rows = turns.select(F.struct("conv_id").alias("conv"), packed_rows(turns).alias("row"))
        placed = stored(numbered(rows, "conv", ["row.turn", "row.role", "row.text"], "turns-in-order"), "turns")
        role, text = (F.coalesce(f"row.{name}", F.lit("")) for name in ("role", "text"))
        seen = placed.select("conv", "place", F.md5(F.concat(role, F.lit("\n"), text)).alias("content"))
        first = seen.groupBy("conv", "content").agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("first"))
        ending = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
        start = F.substring(role, 1, 1)
        known = placed.select(
            "conv",
            "place",
            F.floor(F.col("place") / F.ceil(F.sqrt("size"))).alias("block"),
            F.col("row.turn").alias("turn"),
            F.when(start.isin("s", "u", "a"), start).otherwise("o").alias("role"),
            ending.alias("ending"),
        ).join(first, ["conv", "place"], "left")
        fault = F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate")
        known = known.withColumn("fault", fault.when(~F.col("ending").isin(".", "!", "?"), "truncated"))
        letter = F.when(F.col("fault") == "truncated", F.upper("role")).when(F.col("fault").isNull(), F.col("role"))
        letter = F.coalesce(letter, F.translate("role", LETTERS, FORBIDDEN))
        self.rows, self.faults = placed, stored(known.select("conv", "place", "block", "turn", "role", "fault", letter.alias("letter")), "turn-faults")
        self.blocks, self.costs = self._blocks()

    def _blocks(self) -> tuple[DataFrame, DataFrame]:
        """Blocks of rows with the state before each, and the cost of each conversation."""
        in_order = lambda value: F.transform(F.array_sort(F.collect_list(F.struct(*value))), lambda x: x[value[1]])
        blocks = self.faults.groupBy("conv", "block").agg(
            F.array_join(in_order(["place", "letter"]), "").alias("letters"), F.min("place").alias("start")
        )
        blocks = stored(blocks.withColumn("costs", F.udf(block_costs, "array<long>", useArrow=True)("letters")), "turn-blocks")
        # One row of costs per checkpoint.
        costs = blocks.groupBy("conv").agg(in_order(["block", "costs"]).alias("costs"))
        costs = costs.withColumn("costs", F.udf(checkpoint_costs, "array<array<long>>", useArrow=True)("costs"))
        costs = stored(costs, "checkpoint-costs")
        behind = costs.select("conv", F.posexplode("costs").alias("block", "after"), F.size("costs").alias("n"))
        behind = behind.where("block > 0").select(
            "conv", (F.col("block") - 1).cast("long").alias("block"), "after", (F.col("block") == F.col("n") - 1).alias("last")
        )
        walked = blocks.drop("costs").join(behind, ["conv", "block"])
        walked = stored(walked.withColumn("exits", F.udf(block_exits, "array<int>", useArrow=True)("letters", "after", "last")), "block-exits")
        states = walked.groupBy("conv").agg(in_order(["block", "exits"]).alias("exits"))
        states = states.select("conv", F.posexplode(F.udf(entry_states, "array<int>", useArrow=True)("exits")).alias("block", "state"))
        blocks = walked.drop("exits").join(states.withColumn("block", F.col("block").cast("long")), ["conv", "block"])
        edits = F.udf(block_turns, "array<struct<row:int,edit:string,role:string>>", useArrow=True)
        return stored(blocks.withColumn("edits", edits("letters", "after", "last", "state")), "block-edits"), costs

    def turns(self) -> DataFrame:
        """Every row and inserted turn with its ``edit`` (Keep, Rerole, Delete or Insert by initial) and new role.

        Within a conversation, ``step`` gives the order.  Inserted turns have
        an empty text and no values in other columns; deleted rows are as they were.
        """
        done = self.blocks.select("conv", "block", "start", F.posexplode("edits").alias("at", "done"))
        done = done.select(
            "conv", F.struct("block", "at").alias("step"), (F.col("start") + F.col("done.row")).alias("place"), "done.edit", "done.role"
        )
        joined = done.join(self.rows.select("conv", "place", "row"), ["conv", "place"], "left")
        named = F.when(F.col("role") == "u", "user").otherwise("assistant")
        return with_columns(
            joined,
            "row",
            {
                "conv_id": F.col("conv.conv_id"),
                "step": F.col("step"),
                "edit": F.col("edit"),
                "role": F.when(F.col("edit").isin("I", "R"), named).otherwise(F.col("row.role")),
                "text": F.when(F.col("edit") == "I", "").otherwise(F.col("row.text")),
            },
        )

    def summary(self) -> DataFrame:
        """Per conversation: missing turn numbers, rows by first fault, wrong neighbours, cost and edits."""
        count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
        faults = self.faults.groupBy("conv").agg(*[count(fault) for fault in ("blank", "duplicate", "truncated")])
        numbers = self.faults.groupBy("conv", "turn").count().groupBy("conv").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
        )
        roles = F.translate("letters", FORBIDDEN + LETTERS.upper(), LETTERS * 2)
        before = F.lag(F.right(roles, F.lit(1))).over(Window.partitionBy("conv").orderBy("block"))
        roles = F.concat(F.coalesce(before, F.lit("")), roles)
        # A look ahead keeps each role available to the pair after it.
        pairs = self.blocks.select("conv", "block", "edits", (F.length(roles) - 1 - F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))).alias("illegal"))
        text = F.array_join(F.transform("edits", lambda x: x["edit"]), "")
        edits = pairs.groupBy("conv").agg(
            F.sum("illegal").alias("illegal"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", text.alias("text")))), lambda x: x["text"]), "").alias("edits"),
        )
        cost = self.costs.select("conv", F.col("costs")[0][0].alias("cost"))
        joined = faults.join(numbers, "conv").join(edits, "conv").join(cost, "conv")
        return joined.select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")


def repair_conversations(turns: DataFrame) -> Repair:
    """Find and mend faults in ``turns`` (conv_id, turn, role, text, and columns that pass through).

    Rows of a conversation are taken by turn, then role and text, nulls first.
    A row is blank without a sign other than white space, else a duplicate if
    its role and text came before, else truncated if it does not end in a
    full stop, exclamation or question mark.  Blank and duplicate rows are
    deleted.  Null roles and texts count as empty; rows with a null conv_id
    are one conversation.  Roles are told by their first letter.  An empty
    table has no conversations.
    """
    return Repair(turns)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): digest of each conversation's turns as ``role:text`` lines, in order of ``step``.

    A conversation's lines pass one by one, so its length does not matter.
    """

    def digest(batches):
        current, total = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if total is None or conv_id != current:
                    if total is not None:
                        done.append((current, total.hexdigest()))
                    current, total = conv_id, hashlib.sha256(line.encode("utf-8", "replace"))
                else:
                    total.update(b"\n" + line.encode("utf-8", "replace"))
            yield packed(done)
        if total is not None:
            yield packed([(current, total.hexdigest())])

    def packed(done):
        ids, digests = ([row[k] for row in done] for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "step", line.alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").drop("step").mapInArrow(digest, "conv_id long, sha256 string")
