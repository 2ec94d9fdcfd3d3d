"""Conversation repair against a search for the cheapest edits, on made-up and deliberately faulty chats."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from revlens.llm import conversation_repair as C

FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def cheapest(rows):
    """What the repair of one conversation must return, by a shortest-path search over (cost, edits)."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns, seen, faults = [turn for turn, *_ in rows if turn is not None], set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(rows) and state in (0, 3):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        fills = [(initial, ROLES[initial]) for initial in FOLLOWS[state] if initial in ROLES]
        steps = [(2, "I", i, FOLLOWS[state][initial], (f"{role}:",)) for initial, role in fills]
        if i < len(rows):
            _, role, text = rows[i]
            steps.append((3, "D", i + 1, state, ()))
            if faults[i] in ("", "truncated"):
                cut = faults[i] == "truncated"
                steps += [(2 + cut, "R", i + 1, FOLLOWS[state][initial], (f"{name}:{text}",)) for initial, name in fills]
                if role[:1] in FOLLOWS[state]:
                    steps.append((int(cut), "K", i + 1, FOLLOWS[state][role[0]], (f"{role}:{text}",)))
        for more, edit, at, to, lines in steps:
            heapq.heappush(queue, (cost + more, audit + edit, at, to, out + lines))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("piece_rows", [10_000, 3])
def test_repair_is_the_cheapest(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(C, "PIECE_ROWS", piece_rows)
    rng, conversations = random.Random(5), defaultdict(list)
    for conv in [*range(25), None]:
        for turn in range(rng.choice((1, 2, 5, 9, 30))):
            role = rng.choice(("system", "user", "assistant", "user", "assistant", "tool", None))
            text = rng.choice(("Yes.", "No!", "Why?", "cut of", "", " \n", None, "好。", f"Line {turn}.\nMore."))
            conversations[conv].append((rng.choice((turn, turn, turn, turn + 2, None)), role, text))
    conversations[100] = [(turn, "user", f"Again {turn}.") for turn in range(40)]  # its costs never become independent of the end
    conversations[101] = [(0, "user", "Same.")] * 20
    rows = [(conv, *turn, 7) for conv, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    damaged = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert piece_rows > 3 or C.repair_conversations(damaged).count() > 2 * len(conversations)  # most are in pieces
    got = {row[0]: tuple(row)[1:] for row in C.conversation_audits(damaged).collect()}
    assert got == {conv: cheapest(turns) for conv, turns in conversations.items()}


def test_no_conversations(spark):
    assert C.conversation_audits(spark.createDataFrame([], SCHEMA)).collect() == []
