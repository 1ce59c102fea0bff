"""Repair of conversations against an exhaustive search. All conversations are made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest

from shopframe.llm.conversations import cheapest_repair, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, piece int"


def exhaustive(roles, faults):
    """The cheapest edits by trying all of them, suffix by suffix."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(roles) and last in ("", "a") else []
        step = lambda price, edit, tail: found.append((price + tail[0], edit + tail[1]))
        if inserted < 2:
            step(2, "I", rest(i, follow[last], inserted + 1))
        if i < len(roles):
            step(3, "D", rest(i + 1, last, 0))
            if faults[i] not in "bd":
                more = faults[i] == "t"
                step(2 + more, "R", rest(i + 1, follow[last], 0))
                if roles[i] == follow[last] or (roles[i] == "s" and last == ""):
                    step(more, "K", rest(i + 1, roles[i], 0))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_search_equals_exhaustive_search():
    rng = random.Random(2)
    for _ in range(1500):
        n = rng.randrange(9)
        roles, faults = "".join(rng.choices("suua a", k=n)), "".join(rng.choices("--tbd", k=n))
        assert cheapest_repair(roles, faults) == exhaustive(roles, faults), (roles, faults)


@pytest.mark.parametrize("roles", ["u" * 1000, "au" * 500, "s" * 1000, "uus a" * 200])
def test_long_conversations_are_solved(roles):
    assert cheapest_repair(roles, "-t-" * 333 + "-") == exhaustive_long(roles, "-t-" * 333 + "-")


def exhaustive_long(roles, faults):
    """The same search from the end, without recursion."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    after = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        more, here = fault == "t", {}
        for last in follow:
            ways = [(3 + after[last][0], "D" + after[last][1])]
            if fault not in "bd":
                ways.append((2 + more + after[follow[last]][0], "R" + after[follow[last]][1]))
                if role == follow[last] or (role == "s" and last == ""):
                    ways.append((more + after[role][0], "K" + after[role][1]))
            here[last] = min(ways)
        for _ in range(2):
            here = {last: min(best, (2 + here[follow[last]][0], "I" + here[follow[last]][1])) for last, best in here.items()}
        after = here
    return after[""]


def model(rows):
    """Report and digest of one conversation; ``rows`` are turn, role and text."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, faults = set(), ""
    for _, role, text in rows:
        bare = text.rstrip("\t\n\v\f\r ")
        faults += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
    roles = "".join(r[:1] if r[:1] and r[:1] in "sua" else " " for _, r, _ in rows)
    cost, audit = exhaustive_long(roles, faults)
    turns = {t for t, _, _ in rows if t is not None}
    out, last, i = [], "", 0
    name = lambda: "assistant" if last == "u" else "user"
    for edit in audit:
        if edit == "I":
            out.append(f"{name()}:")
        elif edit != "D":
            out.append(f"{rows[i][1] if edit == 'K' else name()}:{rows[i][2]}")
        if edit != "D":
            last = out[-1][0]
        i += edit != "I"
    assert re.fullmatch("(s?(ua)+)?", "".join(o[0] for o in out))
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit), hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None


@pytest.mark.parametrize("piece_turns", [4, 1024])
def test_report_and_turns_equal_a_plain_model(spark, piece_turns):
    rng = random.Random(3)
    texts = [None, "", " \n", "Yes.", "No!", "Well", "Is it? \t", "ends.\xa0", "$^", "x" * 200_000 + "."]
    conversations = {
        c: [(rng.choice([None, *range(-2, 12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", "$", None]), rng.choice(texts))
            for _ in range(rng.choice([1, 2, 5, 9, 40]))] for c in range(60)}
    conversations[60] = [(i, "user", "Same.") for i in range(300)] + [(7, "user", "Same.")] * 50  # one holds a third of all rows
    rows = [(c, t, r, x, "other", 1) for c, turns in conversations.items() for t, r, x in turns]
    report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_turns)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(turns).collect()}
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        want, digest = model(turns)
        assert got[c] == want and digests.get(c) == digest, c


def test_no_conversations(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0
