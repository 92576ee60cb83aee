"""Repairs against a search through all edits, on made-up chats."""

import hashlib
import itertools
import random
import re

import pytest

from cardledger.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
TEXTS = ["Yes.", "No!", "cut", "Why? ", "", " \n", None, "cut . x", "é.\t"]


def cheapest(rows, budget):
    """All edit sequences within a cost, depth first; the least by cost and
    initials, with the repaired messages."""
    best = None

    def go(i, cost, audit, out):
        nonlocal best
        if cost > budget or best and cost > best[0]:
            return
        if i == len(rows):
            roles = "".join((r or " ")[:1] for r, _ in out)
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, audit, out), (cost, audit, out), key=lambda b: b[:2])
        else:
            role, text, fault = rows[i]
            extra = 3 if fault == "truncated" else 0
            go(i + 1, cost + 4, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                go(i + 1, cost + extra, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 3 + extra, audit + "R", [*out, (new, text)])
        for new in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*out, (new, "")])

    go(0, 0, "", [])
    return best


def expected(messages):
    nulls_first = lambda v: (v is not None, v if v is not None else 0)
    messages = sorted(messages, key=lambda m: (nulls_first(m[0]), (m[1] is not None, m[1] or ""), (m[2] is not None, m[2] or "")))
    seen, rows = set(), []
    for _, role, text in messages:
        solid = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    turns = [t for t, _, _ in messages if t is not None]
    initials = [(r or "")[:1] for r, _, _ in rows]
    count = lambda f: sum(x == f for _, _, x in rows)
    cost, audit, out = cheapest(rows, 4 * len(rows))
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        count("blank"), count("duplicate"), count("truncated"),
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
        cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


def test_repairs(spark):
    r = random.Random(5)
    chats = {}
    for i in range(250):
        roles = r.choice([["user", "assistant"], ["user", "assistant", "system", None, "tool"]])
        chats[i] = [(r.choice([None, *range(6)]) if i % 3 else t, r.choice(roles), r.choice(TEXTS[: r.choice([2, 5, 9])])) for t in range(r.randint(1, 5))]
    rows = [(i, *m, "clash") for i, chat in chats.items() for m in chat]
    r.shuffle(rows)
    got = cr.summarise_repairs(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id").collect()
    assert [tuple(x) for x in got] == [(i, *expected(chat)) for i, chat in chats.items()]


def test_empty_table_and_null_conversation(spark):
    assert cr.summarise_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Yes.", "x")]
    (row,) = cr.summarise_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.conv_id, row.audit, row.cost) == (None, "KK", 0)


def test_edits_carry_the_repaired_messages(spark):
    rows = [(1, 0, "tool", "Hello.", ""), (1, 1, "user", "Go on", ""), (1, 2, "user", "Go on", ""), (1, 4, "assistant", "Done.", "")]
    got = [(r.edit, r.turn, r.fault, r.old_role, r.role, r.text) for r in cr.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [
        ("D", 0, None, "tool", None, "Hello."),
        ("K", 1, "truncated", "user", "user", "Go on"),
        ("D", 2, "duplicate", "user", None, None),
        ("K", 4, None, "assistant", "assistant", "Done."),
    ]


@pytest.mark.parametrize("pattern", ["ua", "uaa", "sua", "uat"])
def test_few_edits_stay_in_memory(pattern):
    search, held = cr.Repair(), 0
    for i in range(3_000):
        final = search.add((i, None, None, "x"), pattern[i % len(pattern)], None)
        held += 1 - sum(edit != "I" for edit, _, _ in final)
        assert held < 10
    assert sum(edit != "I" for edit, _, _ in search.finish()) == held
