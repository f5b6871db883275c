"""Repairs of made-up, deliberately damaged conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from shelfscope.llm.turn_repair import audit_conversations

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """(cost, audit, repaired text) by best-first search; rows are (role, text, fault)."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, kept = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(kept)
        if (i, last) in done:
            continue
        done.add((i, last))
        role = NEXT[last]
        heapq.heappush(queue, (cost + 2, audit + "I", i, role[0], (*kept, f"{role}:")))
        if i == len(rows):
            continue
        own, text, fault = rows[i]
        heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, kept))
        if fault not in ("blank", "duplicate"):
            cut = fault == "truncated"
            heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, role[0], (*kept, f"{role}:{text}")))
            if own[:1] == role[0] or (own[:1] == "s" and last == ""):
                heapq.heappush(queue, (cost + cut, audit + "K", i + 1, own[:1], (*kept, f"{own}:{text}")))


def expected(turns: list[tuple[int | None, str | None, str | None]]) -> tuple:
    seen, rows = set(), []
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0)):
        role, text = (" " if v is None else v for v in (role, text))
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = cheapest(rows)
    faults = [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("chunk_turns", [4096, 3])
def test_repairs_are_the_cheapest_and_least(spark, chunk_turns):
    r = random.Random(5)
    chats = {i: [(t if r.random() < 0.9 else t * 3, r.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                  r.choice(["Yes.", "No!", "well", " \n", "", f"{t}. é?", f"part {t}", f"Done {t}.\n "])) for t in range(r.randint(1, 24))] for i in range(300)}
    chats = {i: list({t[0]: t for t in c}.values()) for i, c in chats.items()}
    chats[300] = [(None, None, None)]
    chats[None] = [(0, "user", "Hi."), (2, None, "?"), (5, "assistant", None)]
    chats[301] = [(t, "user" if t % 2 else "assistant", f"turn {t}.") for t in range(700)]
    frame = spark.createDataFrame([(c, *t, 1) for c, turns in chats.items() for t in turns], "conv_id long, turn long, role string, text string, audit int")
    got = {row.conv_id: tuple(row)[1:] for row in audit_conversations(frame, chunk_turns).collect()}
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        assert got[conv] == expected(turns), turns
    assert audit_conversations(frame.limit(0)).count() == 0
