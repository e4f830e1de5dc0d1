"""Repairs of small chats against a search through all edits; every chat is made up for the tests."""

import itertools
import random
import re

import pytest

from adledger.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(repair.SPACES)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return out


def best_repair(turns):
    """(cost, edits, roles) of the cheapest repair, by dynamic programming over all role strings up to a length."""
    wrong = faults(turns)
    found = {(0, ""): (0, "")}  # (turns used, roles so far) -> (cost, edits)
    done = []
    for used in range(len(turns) + 1):
        here = sorted((roles for i, roles in found if i == used), key=len)
        queue = list(here)
        while queue:
            roles = queue.pop(0)
            cost, edits = found[used, roles]
            if SOUND.fullmatch(roles) and used == len(turns):
                done.append((cost, edits, roles))
            steps = [("I", 0, r, 5) for r in "ua"]
            if used < len(turns):
                steps.append(("D", 1, "", 2))
                if wrong[used] in (None, "truncated"):
                    more = 5 * (wrong[used] == "truncated")
                    steps += [("R", 1, r, 1 + more) for r in "ua"] + [("K", 1, turns[used][0][:1] or "?", more)]
            for edit, taken, role, price in steps:
                then = roles + role
                if not re.fullmatch(r"s?(ua)*u?", then) or cost + price > 2 * len(turns) + 10:
                    continue
                way, key = (cost + price, edits + edit), (used + taken, then)
                if key not in found or way < found[key]:
                    found[key] = way
                    if not taken:
                        queue.append(then)
    return min(done)


def chat(rng, size):
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["", "a.", "b", "c!", "d?", "e. ", "f."])) for _ in range(size)]


@pytest.mark.parametrize("block", [1, 3, 16])
def test_repairs_are_the_cheapest(block, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    chats = [chat(rng, rng.randint(0, 7)) for _ in range(400)]
    chats += [list(c) for c in itertools.product([("user", "x."), ("assistant", "y"), ("system", "z.")], repeat=4)]
    for turns in chats:
        if not turns:
            continue
        held, out = repair._Conversation(1), []
        for k, ((role, text), fault) in enumerate(zip(turns, faults(turns))):
            if len(held.rows) - held.searched >= block:
                out += held.search(last=False)
            held.rows.append((k, fault or "", role, text))
        out += held.search(last=True)
        cost, edits, roles = best_repair(turns)
        assert "".join(r[2] for r in out) == edits, (turns, edits)
        assert "".join(r[5][0] for r in out if r[5]) == roles
        assert [r[6] for r in out if r[2] in "KR"] == [t for (_, t), r in zip(turns, [r for r in out if r[2] != "I"]) if r[2] != "D"]


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "hi."), (1, 1, "assistant", "yes."), (1, 1, "assistant", "yes."), (1, None, "system", "rules."), (2, 5, None, None),
        (None, 0, "user", "a."), (None, 1, "user", "b."), (3, 0, "user", "x" * 200_000 + "."), (3, 1, "assistant", " "),
    ] + [(4, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(1000) if i != 501]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    got = {}
    for r in repair.repair_conversations(df.repartition(3)).collect():
        got.setdefault(r.conv_id, []).append(r)
    edits = {c: "".join(r.edit for r in rs) for c, rs in got.items()}
    assert {c: edits[c] for c in (1, 2, None, 3)} == {1: "KKKD", 2: "D", None: "KR", 3: "DD"}
    assert sorted(edits[4]) == ["D"] + ["K"] * 998 and "".join(r.role[0] for r in got[4] if r.role) == "ua" * 499
    assert [r.fault for r in got[1]] == [None, None, None, "duplicate"] and got[1][0].text == "rules."
    assert repair.repair_conversations(df.limit(0)).collect() == []
