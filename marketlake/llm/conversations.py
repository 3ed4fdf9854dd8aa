"""Repair of chat transcripts whose turns are blank, repeated, cut off or out of order.

A sound transcript opens with at most one system turn, after which user and
assistant take turns, the assistant last. Each conversation is brought to that
form by the cheapest edits: keep a turn, give it another role, delete it, or
insert an empty one. Among equally cheap ways the one whose edit letters come
first in ASCII order wins, so a repair is the same on every run.

One integer holds all there is to compare about a way through a conversation.
Its high digits are the cost. Low digits, one per edit from left to right, hold
the letters, with zeros behind the last. Edits add to it, and the smallest
integer at each node of the graph (turns read, role of the last turn kept) is
the answer. After every ``BLOCK`` turns the ways still open are numbered in the
order of their letters; that number stands for them from then on, which keeps
the integers short however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import BLANKS

#: Edits in ASCII order and what each costs.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Cost of leaving a turn in that does not end a sentence.
UNFINISHED = 5

BLOCK = 64
PLACES = 3 * BLOCK + 2  # a turn needs one edit, and at most two turns are inserted at one place
LENGTH_BITS = 16
ORDER_AT = LENGTH_BITS + 3 * PLACES
COST_AT = ORDER_AT + 2
DIGIT = {letter: i for i, letter in enumerate(COSTS, 1)}

#: States by the last turn kept: none, system, user, assistant. A user turn may
#: follow all but a user turn, an assistant turn only that.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}


def _edited(way: int, letter: str, extra: int = 0) -> int:
    place = PLACES - 1 - (way & (1 << LENGTH_BITS) - 1)
    return way + (COSTS[letter] + extra << COST_AT) + (DIGIT[letter] << LENGTH_BITS + 3 * place) + 1


class Repair:
    """Cheapest edits of one conversation, whose turns are added in order."""

    def __init__(self):
        self.ways = {0: 0}
        self.done: list[list[tuple[int, str]]] = []  # per block: the way before it and its letters, in order
        self.turns = 0

    def _insert(self) -> None:
        for _ in range(2):
            for state, way in list(self.ways.items()):
                longer = _edited(way, "I")
                if longer < self.ways.get(NEXT[state], longer + 1):
                    self.ways[NEXT[state]] = longer

    def add(self, role: str, must_go: bool, unfinished: bool) -> None:
        """Add a turn; one that ``must_go`` can only be deleted."""
        self._insert()
        after: dict[int, int] = {}
        for state, way in self.ways.items():
            ends = [(state, _edited(way, "D"))]
            if not must_go:
                extra = UNFINISHED * unfinished
                fits = {"s": 1 if state == 0 else 0, "u": 2, "a": 3}.get(role[:1], 0)
                if fits == 1 or fits == NEXT[state]:
                    ends.append((fits, _edited(way, "K", extra)))
                ends.append((NEXT[state], _edited(way, "R", extra)))
            for end, longer in ends:
                after[end] = min(longer, after.get(end, longer))
        self.ways = after
        self.turns += 1
        if self.turns % BLOCK == 0:
            self._close_block()

    def _close_block(self) -> None:
        in_order = sorted(self.ways.items(), key=lambda item: item[1] & (1 << COST_AT) - 1)
        self.done.append([self._split(way) for _, way in in_order])
        self.ways = {state: (way >> COST_AT << COST_AT) + (i << ORDER_AT) for i, (state, way) in enumerate(in_order)}

    @staticmethod
    def _split(way: int) -> tuple[int, str]:
        letters = "".join(" DIKR"[way >> LENGTH_BITS + 3 * place & 7]
                          for place in range(PLACES - 1, PLACES - 1 - (way & (1 << LENGTH_BITS) - 1), -1))
        return way >> ORDER_AT & 3, letters

    def result(self) -> tuple[int, str]:
        """Cost and letters of the cheapest way."""
        self._insert()
        best = min(way for state, way in self.ways.items() if state in (0, 3))
        before, letters = self._split(best)
        parts = [letters]
        for block in reversed(self.done):
            before, letters = block[before]
            parts.append(letters)
        return best >> COST_AT, "".join(reversed(parts))


PLAN = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
PLAN_COLUMNS = [c.split()[0] for c in PLAN.split(", ")]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan per conversation from its turns in order; a task's memory holds one conversation's letters."""

    def finished() -> pa.RecordBatch:
        cost, audit = repair.result()
        gaps = last - first + 1 - n_numbers if n_numbers else 0
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array([previous["conv_id"]], pa.int64()), "gaps": [gaps], **{k: [n] for k, n in faults.items()},
            "cost": [cost], "audit": [audit]})

    previous = None
    for row in _rows(batches):
        if previous is None or row["conv_id"] != previous["conv_id"]:
            if previous is not None:
                yield finished()
            repair, previous, n_numbers, last = Repair(), None, 0, None
            faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        turn = row["turn"]
        if turn is not None and turn != last:
            first, last, n_numbers = (turn if n_numbers == 0 else first), turn, n_numbers + 1
        again = row["again"] or (previous is not None and all(row[c] == previous[c] for c in ("turn", "role", "text")))
        fault = "blank" if row["blank"] else "duplicate" if again else "truncated" if row["unfinished"] else None
        if fault:
            faults[fault] += 1
        if previous is not None and previous["role"][:1] + row["role"][:1] not in ("su", "ua", "au"):
            faults["illegal"] += 1
        repair.add(row["role"], fault in ("blank", "duplicate"), fault == "truncated")
        previous = row
    if previous is not None:
        yield finished()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[dict]]]:
    """Plans and, in pieces, the turns that stay, from rows where each plan stands before its turns."""

    def inserted() -> Iterator[dict]:
        nonlocal at, state
        while audit[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield {"turn": None, "role": ROLES[state], "text": "", "edit": "I"}

    plan = None
    for row in _rows(batches):
        if row["plan"] is not None:
            if plan is not None:
                yield plan, list(inserted())
            plan, audit, at, state = {"conv_id": row["conv_id"], **row["plan"]}, row["plan"]["audit"], 0, 0
            continue
        turns = list(inserted())
        edit, at = audit[at], at + 1
        if edit != "D":
            state = 1 if edit == "K" and row["role"][:1] == "s" else NEXT[state]
            turns.append({"turn": row["turn"], "role": row["role"] if edit == "K" else ROLES[state], "text": row["text"],
                          "edit": edit})
        yield plan, turns
    if plan is not None:
        yield plan, list(inserted())


def _planned_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order behind their conversation's plan, each conversation in one partition."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 text("role").alias("role"), text("text").alias("text"))
    said = F.sha2(F.concat_ws("\0", "role", "text"), 256)
    place = F.coalesce("turn", F.lit(-2 ** 63))
    # Lines said more than once are few; only they are looked up again.
    repeated = (turns.groupBy("conv_id", said.alias("said")).agg(F.min(place).alias("first"), F.max(place).alias("latest"))
                .where("first < latest").select(F.col("conv_id").alias("_conv"), "said", "first"))
    words = F.btrim("text", F.lit(BLANKS))
    ordered = (turns.withColumn("_said", said)
               .join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_said") == F.col("said")), "left")
               .select("conv_id", "turn", "role", "text", (words == "").alias("blank"),
                       F.coalesce(place > F.col("first"), F.lit(False)).alias("again"),
                       (~F.right(words, F.lit(1)).isin(".", "!", "?")).alias("unfinished"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    plans = ordered.mapInArrow(_plans, f"conv_id bigint, {PLAN}")
    heads = plans.select("conv_id", F.struct(*PLAN_COLUMNS).alias("plan"), *[
        F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))])
    both = heads.unionByName(turns.withColumn("plan", F.lit(None).cast(heads.schema["plan"].dataType)))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("plan"), "turn", "role", "text")


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, turn, role, text, edit``.

    ``place`` counts the turns that stay from 0; inserted ones have no ``turn``.
    Input columns are read as by :func:`repair_report`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place = None, 0
        for plan, turns in _repaired(batches):
            if plan is not current:
                current, place = plan, 0
            if turns:
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": plan["conv_id"], "place": place + i, **turn} for i, turn in enumerate(turns)], schema=pa.schema(
                        {"conv_id": pa.int64(), "place": pa.int64(), "turn": pa.int64(), "role": pa.string(),
                         "text": pa.string(), "edit": pa.string()}))
            place += len(turns)

    return _planned_turns(conversations).mapInArrow(
        run, "conv_id bigint, place bigint, turn bigint, role string, text string, edit string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a checksum of the result.

    ``conversations`` has ``conv_id, turn, role, text``; further columns are
    ignored. Turns are read by ``turn``, those without one first, ties by role
    and text. A null role or text counts as one blank; rows without ``conv_id``
    are one conversation.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: no word, said before, or
    not the end of a sentence. ``illegal`` counts neighbours whose roles may
    not follow each other. ``cost`` and ``audit`` (a letter per edit: keep,
    rerole, delete, insert) tell the repair, and ``repaired_sha256`` is the
    checksum of its lines ``role:text``.

    The checksum needs a conversation's lines in one row, so a single task
    streams them; it never holds more of them than one batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([current["conv_id"]], pa.int64()), **{c: [current[c]] for c in PLAN_COLUMNS},
                "repaired_sha256": [digest.hexdigest()]})

        current = None
        for plan, turns in _repaired(batches):
            if plan is not current:
                if current is not None:
                    yield report()
                current, digest, gap = plan, sha256(), ""
            for turn in turns:
                digest.update(f"{gap}{turn['role']}:{turn['text']}".encode())
                gap = "\n"
        if current is not None:
            yield report()

    return _planned_turns(conversations).mapInArrow(run, f"conv_id bigint, {PLAN}, repaired_sha256 string")
