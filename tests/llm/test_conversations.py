"""Conversation repair against a search through all edits. All turns are made up for the test."""

import random
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256

from marketlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    found, said = [], set()
    for _, role, text in rows:
        words = "".join(text.split())
        found.append("blank" if not words else "duplicate" if (role, text) in said
                     else "truncated" if words[-1] not in ".!?" else "")
        said.add((role, text))
    return found


def cheapest(rows, found):
    """Cost, letters and lines of the best repair, trying every edit of every turn."""

    @lru_cache(None)
    def rest(i, last, inserted):
        turn_to = "assistant" if last == "u" else "user"
        options = []

        def then(cost, letter, line, *to):
            if (best := rest(*to)) is not None:
                options.append((cost + best[0], letter + best[1], ([line] if line is not None else []) + best[2]))

        if inserted < 2:
            then(5, "I", f"{turn_to}:", i, turn_to[0], inserted + 1)
        if i == len(rows):
            return min(options + ([(0, "", [])] if last in ("", "a") else []), default=None)
        _, role, text = rows[i]
        then(2, "D", None, i + 1, last, 0)
        if found[i] not in ("blank", "duplicate"):
            extra = 5 * (found[i] == "truncated")
            if role[:1] == turn_to[0] or (role[:1] == "s" and last == ""):
                then(extra, "K", f"{role}:{text}", i + 1, role[:1], 0)
            then(1 + extra, "R", f"{turn_to}:{text}", i + 1, turn_to[0], 0)
        return min(options, default=None)

    for i in range(len(rows), 0, -1):  # from the end, so that no call goes deep
        for last in ("", "s", "u", "a"):
            rest(i, last, 0)
    return rest(0, "", 0)


def report(rows):
    """What the report says of all conversations in ``rows``."""
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in by_id.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        found = faults(turns)
        numbers = {t[0] for t in turns} - {None}
        cost, audit, lines = cheapest(turns, found)
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               *map(found.count, ("blank", "duplicate", "truncated")),
               sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
               cost, audit, sha256("\n".join(lines).encode()).hexdigest()), lines


def made_rows():
    rng = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. ", "ends (here.)"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {i}.")
            for c in range(300) for i in range(rng.randint(1, 9))]
    # longer than several blocks: in order, all from one side, and mixed
    rows += [(900, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(301)]
    rows += [(901, i, "user", f"Line {i}.") for i in range(200)]
    rows += [(None, i, rng.choice(roles), rng.choice(texts + [f"Line {i}."] * 9)) for i in range(260)]
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = made_rows()
    frame = spark.createDataFrame([(*r, 1) for r in rows], f"{SCHEMA}, cost int").repartition(7)
    want = dict((r[0], (r, lines)) for r, lines in report(rows))
    got = {r[0]: tuple(r) for r in conversations.repair_report(frame).collect()}
    assert got.keys() == want.keys() and not [(got[c], want[c][0]) for c in got if got[c] != want[c][0]]
    turns = defaultdict(list)
    for r in conversations.repair_turns(frame).collect():
        turns[r.conv_id].append((r.place, f"{r.role}:{r.text}"))
    for conv, (_, lines) in want.items():
        assert sorted(turns[conv]) == list(enumerate(lines))


def test_insert_where_it_pays(monkeypatch):
    monkeypatch.setitem(conversations.COSTS, "I", 1)
    repair = conversations.Repair()
    for _ in range(conversations.BLOCK + 1):
        repair.add("user", False, False)
    assert repair.result() == (conversations.BLOCK // 2 + 1, repair.result()[1])
    one = conversations.Repair()
    one.add("user", False, False)
    assert one.result() == (1, "KI")


def test_empty_table(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversations.Repair().result() == (0, "")
