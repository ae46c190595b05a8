"""Conversation repair against trying every sequence of edits; all turns are made up."""

import hashlib
import random
import re
from itertools import product

from tabcorpus.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def every_repair(turns: list[tuple[str, str]], inserts: int) -> tuple[int, str, str]:
    """The cheapest and then least audit of all that insert at most so many turns, and the roles it gives."""
    found = []

    def go(i: int, left: int, cost: int, audit: str, roles: str) -> None:
        if i == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, audit, roles))
        if left:
            for role in "ua":
                go(i, left - 1, cost + 2, audit + "I", roles + role)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, left, cost + 3, audit + "D", roles)
            if fault in "kt":
                more = cost + (fault == "t")
                go(i + 1, left, more, audit + "K", roles + role)
                for other in "ua":
                    go(i + 1, left, more + 2, audit + "R", roles + other)

    go(0, inserts, 0, "", "")
    return min(found)


def test_short_conversations_are_repaired_as_by_trying_everything():
    for size in range(4):
        for letters in product("suat", repeat=size):
            for faults in product("ktd", repeat=size):
                turns = list(zip(letters, faults, strict=True))
                text = "".join(a + b for a, b in turns)
                assert conversations.repair(text) == every_repair(turns, 3)[:2], text


def test_blocks_change_nothing(monkeypatch):
    rng = random.Random(2)
    some = ["".join(rng.choice("suat") + rng.choice("kkktbd") for _ in range(rng.randint(1, 28))) for _ in range(150)]
    whole = [conversations.repair(t) for t in some]
    monkeypatch.setattr(conversations, "BLOCK", 3)
    assert [conversations.repair(t) for t in some] == whole


def expected_report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, turns, counts = set(), [], {"b": 0, "d": 0, "t": 0, "k": 0}
    for _, role, text in rows:
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "b" if not stripped else "d" if (role, text) in seen else "k" if stripped[-1] in ".!?" else "t"
        seen.add((role, text))
        counts[fault] += 1
        turns.append(((role or " ")[0], fault))
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, roles = every_repair(turns, 3)
    lines, left, made = [], iter(rows), iter(roles)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)[1:]
        if letter != "D":
            initial = next(made)
            lines.append(f"{role if letter == 'K' else ROLES[initial]}:{text}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, counts["b"], counts["d"], counts["t"], illegal, cost, audit, digest


def test_reports_match_a_plain_version(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "é. ", "long " * 20_000 + "."]
    table = {}
    for conversation in [None, *range(60)]:
        size, turn = rng.randint(1, 6), 0
        table[conversation] = rows = []
        for _ in range(size):
            turn += rng.choice([1, 1, 1, 3])
            rows.append((turn, rng.choice([*ROLES.values(), None]), rng.choice(texts)))
            if rng.random() < 0.2:
                rows.append(rows[-1])
        if rng.random() < 0.3:
            rows[0] = (None, *rows[0][1:])
    rows = [(c, *r, "x") for c, rs in table.items() for r in rs]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string")
    known = spark.createDataFrame([(c,) for c in [*table, 99]], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_report(turns, known).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    plain = {c: [(t, role or "", text or "") for t, role, text in rs] for c, rs in table.items()}
    assert got == {c: expected_report(rs) for c, rs in plain.items()}
    assert conversations.repair_report(turns.limit(0)).count() == 0
