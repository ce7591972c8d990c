"""Conversation repair against a plain search; all turns are made up for the tests."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pytest

from souqline.llm.conversation_repair import repair_conversations


def by_search(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired) of one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        ends = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends not in ".!?" else "")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(i, state, inserts=0):
        """Cheapest (cost, audit, turns) from row i on."""
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        added = follows[state][-1]
        if inserts < 3:
            c, a, t = best(i, added, inserts + 1)
            ways.append((c + 5, "I" + a, ((None, names[added], ""), *t)))
        if i < len(rows):
            c, a, t = best(i + 1, state)
            ways.append((c + 2, "D" + a, t))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] else 0
                c, a, t = best(i + 1, added)
                ways.append((c + 1 + extra, "R" + a, ((rows[i][0], names[added], rows[i][2]), *t)))
                if initials[i] and initials[i] in follows[state]:
                    c, a, t = best(i + 1, initials[i])
                    ways.append((c + extra, "K" + a, (rows[i], *t)))
        return min(ways, key=lambda w: w[:2], default=(10 ** 9, "", ()))

    for i in reversed(range(len(rows))):  # from the end, so that the search never goes deep
        for state in follows:
            best(i, state)
    turns = {t for t, _, _ in rows} - {None}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, *best(0, ""))


@pytest.fixture(scope="module")
def conversations():
    random = np.random.default_rng(3)
    texts = ["Hello.", "How are you?", "Fine!", "cut off", "", " \t", None, "What now?", "One. Two.", "Yes. \n", "no"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    made = {}
    for conv in [None, *range(120)]:
        size = int(random.integers(1, 12)) if conv != 7 else 90
        made[conv] = [(None if random.random() < 0.05 else int(random.integers(0, 12)), roles[random.integers(len(roles))],
                       texts[random.integers(len(texts))]) for _ in range(size)]
    made[200] = [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(300)]
    made[201] = [(i, ["assistant", "user", "user"][i % 3], f"Turn {i}{'.' * (i % 4 > 0)}") for i in range(300)]
    made[202] = [(0, "system", "Be brief.")]
    made[203] = [(4, "user", "Same.")] * 150
    made[204] = [(0, "user", "word " * 100_000 + "."), (1, "assistant", "ok.")]
    return made


@pytest.mark.parametrize("task_turns", [1 << 17, 25])
def test_repairs_match_a_plain_search(spark, conversations, task_turns):
    rows = [(c, *row, 1, "x", True) for c, turns in conversations.items() for row in turns]
    # Columns with the names of the operator's own helpers do no harm.
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int, piece string, new boolean").repartition(5)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, tuple(map(tuple, r.repaired)))
           for r in repair_conversations(table, task_turns).collect()}
    assert len(got) == len(conversations)
    for conv, turns in conversations.items():
        assert got[conv] == by_search(turns), conv
    for *_, repaired in got.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in repaired))


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
