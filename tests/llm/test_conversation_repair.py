"""Chat repair against a uniform-cost search and plain loops. All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from quoteloom.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, audit string"
ROLES = {"u": "user", "a": "assistant"}


def uniform_cost(initials, faults):
    """Cheapest edits, and of these the first in ASCII order, by trying all in order of price."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, roles = heapq.heappop(queue)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if not re.fullmatch("s?(ua)*u?", roles) or (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        if i < len(initials):
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, roles))
            if faults[i] not in "bd":
                late = faults[i] == "t"
                heapq.heappush(queue, (cost + late, letters + "K", i + 1, roles + initials[i]))
                for r in "ua":
                    heapq.heappush(queue, (cost + late + 2, letters + "R", i + 1, roles + r))
        for r in "ua":
            heapq.heappush(queue, (cost + 2, letters + "I", i, roles + r))


def test_short_chats_of_every_kind():
    for n in range(4):
        for initials in itertools.product("sua?", repeat=n):
            for faults in itertools.product("bt.", repeat=n):
                chat = "".join(initials), "".join(faults)
                assert repair.cheapest_edits(*chat) == uniform_cost(*chat), chat


@pytest.mark.parametrize("part", [1, 3, 200])
def test_chats_searched_in_parts(monkeypatch, part):
    monkeypatch.setattr(repair, "PART", part)
    rng = random.Random(part)
    for _ in range(400):
        n = rng.randint(4, 12)
        chat = "".join(rng.choices("sua?", [1, 4, 4, 1], k=n)), "".join(rng.choices("bdt.", [1, 1, 2, 6], k=n))
        assert repair.cheapest_edits.__wrapped__(*chat) == uniform_cost(*chat), chat


def expected(turns):
    """The report of one chat, its turns in order."""
    faults, seen = "", set()
    for _, role, text in turns:
        ink = text.strip(" \t\n\x0b\x0c\r")
        faults += "b" if not ink else "d" if (role, text) in seen else "." if ink[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[:1] or "?" for _, r, _ in turns)
    cost, audit = uniform_cost(initials, faults)
    left, out, roles = list(turns), [], ""
    for edit in audit:
        wanted = "a" if roles[-1:] == "u" else "u"
        _, role, text = (None, None, "") if edit == "I" else left.pop(0)
        if edit != "D":
            role = role if edit == "K" else ROLES[wanted]
            out.append(f"{role}:{text}")
            roles += role[0]
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    sha = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, sha


def test_reports_of_odd_chats(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "Yes.", "Yes. ", "no end", "What?", "Fine!\n", "long " * 300_000, "🙂."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant"] * 3 + ["system", "tool", "", None]),
             rng.choice(texts), "clash") for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += [(99, i, ("user", "assistant")[i % 2], f"Turn {i % 700}.", "clash") for i in range(1500)]
    got = repair.repair_report(spark.createDataFrame(rows, TURNS).repartition(5)).collect()
    chats = {}
    for conv, turn, role, text, _ in rows:
        chats.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert len(got) == len(chats)
    for r in got:
        turns = sorted(chats[r["conv_id"]], key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert tuple(r)[1:] == expected(turns), r


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
