"""Repair of conversation structure by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Turns are kept, given another role, deleted or
inserted; blank and repeated turns have to go.  A Viterbi search finds the cheapest
edits: going backward, it keeps for each state of the grammar the cost of getting
from there to a sound end; going forward, it follows those costs and takes
the edit whose initial comes first where several are equally cheap.

Conversations of any length are searched in parallel.  Rows are sorted over the
cluster and cut into pieces.  What a piece needs from the ones after it is a cost
vector, and vectors that differ only by a constant lead to the same edits, so there
are few.  Pieces start from all of these vectors as a speculation; a run stops as soon
as it differs from an earlier one only by a constant.  The pieces' answers are then
stitched, and each piece runs once more from its true costs and state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import materialise

SPACE = " \t\n\x0b\x0c\r"
PIECE_ROWS = 10_000
PIECE_BYTES = 8_000_000
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FILLS = ("u", "u", "a", "u")  # the role that an inserted or changed turn takes in each state
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
END = (0, 4, 2, 0)  # cost of getting from each state to a sound end when no turn is left
GONE = "x"  # code of a turn that must be deleted; the others are s, u, a or o for another role, in upper case if truncated
Vector = tuple[int, ...]


@lru_cache(maxsize=None)
def costs_before(after: Vector, code: str) -> Vector:
    """Cost from each state before a turn, given those after it."""
    if code == GONE:
        return tuple(DELETE + cost for cost in after)
    cut = TRUNCATED * code.isupper()
    costs = [min(DELETE + after[state], REROLE + cut + after[follows[FILLS[state]]],
                 cut + after[follows[code.lower()]] if code.lower() in follows else DELETE + after[state])
             for state, follows in enumerate(FOLLOWS)]
    for _ in range(2):  # at most two turns are worth inserting in one place
        costs = [min(cost, INSERT + costs[FOLLOWS[state][FILLS[state]]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def relative(vector: Vector) -> Vector:
    """The vector less a constant, the same for all that differ only by one."""
    return tuple(cost - min(vector) for cost in vector)


@lru_cache(maxsize=None)
def edits_at(after: Vector, code: str, state: int) -> tuple[str, int]:
    """The cheapest edits at a turn, insertions before it first, and the state they lead to."""
    costs, edits = costs_before(after, code), ""
    cut = TRUNCATED * code.isupper()
    while True:
        if costs[state] == DELETE + after[state]:
            return edits + "D", state
        filled = FOLLOWS[state][FILLS[state]]
        if costs[state] == INSERT + costs[filled]:
            edits, state = edits + "I", filled
            continue
        kept = FOLLOWS[state].get(code.lower())
        if kept is not None and costs[state] == cut + after[kept]:
            return edits + "K", kept
        return edits + "R", filled


def possible_vectors() -> list[Vector]:
    """Every relative cost vector that any turns can lead to; the first is that of the end."""
    found = [END]
    for vector in found:
        found += sorted({relative(costs_before(vector, code)) for code in "suaoSUAO" + GONE} - set(found))
    return found


VECTORS = possible_vectors()


def backward(codes: str, after: Vector, known: list[list[Vector]] = ()) -> list[Vector]:
    """The relative costs before each turn and after the last; joins a known run where they agree."""
    run = [after]
    for left in range(len(codes) - 1, -1, -1):
        after = relative(costs_before(after, codes[left]))
        for other in known:
            if other[left] == after:
                return other[:left + 1] + run[::-1]
        run.append(after)
    return run[::-1]


def forward(codes: str, run: list[Vector], state: int) -> tuple[list[str], int]:
    """The edits at each turn from a state on, and the last state."""
    edits = []
    for code, after in zip(codes, run[1:]):
        done, state = edits_at(after, code, state)
        edits.append(done)
    return edits, state


def speculate(codes: str) -> tuple[list[int], list[int]]:
    """For each possible vector after the turns: the one before them, and the last state for each first state."""
    runs, before, last = [], [], []
    for vector in VECTORS:
        run = backward(codes, vector, runs)
        if not any(run[0] == other[0] and run[-1] == other[-1] for other in runs):
            runs.append(run)
        before.append(VECTORS.index(run[0]))
        last += [forward(codes, run, state)[1] for state in range(len(FOLLOWS))]
    return before, last


def digest(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()


def fault_codes(roles: list[str], texts: list[str], seen: set[bytes]) -> tuple[str, dict[str, int]]:
    """Each turn's code, and how many turns are blank, duplicate and truncated; ``seen`` are digests of earlier turns."""
    codes, counts, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0}, set(seen)
    for role, text in zip(roles, texts):
        end, key = text.rstrip(SPACE)[-1:], digest(role, text)
        fault = "blank" if not end else "duplicate" if key in seen else "truncated" if end not in ".!?" else None
        seen.add(key)
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    return "".join(codes), counts


def closing(state: int) -> str:
    """The insertions that end a conversation soundly when no turn is left."""
    edits = ""
    while END[state]:
        edits, state = edits + "I", FOLLOWS[state][FILLS[state]]
    return edits


def repaired_turns(roles: list[str], texts: list[str], edits: list[str], state: int) -> list[dict]:
    """The turns after the edits, from a state on; edits after those of the last turn are insertions."""
    turns = []
    for role, text, done in zip([*roles, ""], [*texts, ""], edits):
        for edit in done:
            if edit == "D":
                continue
            filled = FILLS[state]
            if edit == "K":
                filled = role[0]
            turns.append({"role": role if edit == "K" else ROLES[filled], "text": "" if edit == "I" else text})
            state = FOLLOWS[state][filled]
    return turns


def in_pieces(turns: DataFrame) -> DataFrame:
    """(conv, turn, role, text) rows in order, cut into pieces: one row per piece with its turns as arrays.

    Piece numbers ascend within a conversation.  ``open`` marks pieces whose conversation may have others.
    """
    kind = turns.schema["conv"].dataType.simpleString()
    order = [F.col("conv").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role"]
    ranges = turns.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, first, cut, rest = TaskContext.get().partitionId() << 32, True, False, []
        for batch in chain(batches, [None]):
            held = [part for part in (*rest, batch) if part is not None and len(part)]
            if not held:
                continue
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            starts, opened, size, last = [0], [], 0, None
            for i, (conv, length) in enumerate(zip(rows.column(0).to_pylist(), pc.binary_length(rows.column(3)).to_pylist())):
                changed = conv != last
                if i and (changed or i - starts[-1] >= PIECE_ROWS or size >= PIECE_BYTES):
                    opened.append(first or cut or not changed)
                    first, cut, size = first and not changed, not changed, 0
                    starts.append(i)
                last, size = conv, size + length
            if batch is None:  # the last conversation of a partition may go on in the next
                opened.append(True)
                starts.append(len(rows))
            rest = [rows.slice(starts[-1])]
            if opened:
                offsets = pa.array(starts, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(offsets[:-1]), pa.array(range(number, number + len(opened)), pa.int64()), pa.array(opened),
                    *(pa.ListArray.from_arrays(offsets, rows.column(i)) for i in (1, 2, 3))],
                    ["conv", "piece", "open", "turns", "roles", "texts"])
                number += len(opened)

    return materialise(ranges.mapInArrow(gathered, (
        f"conv {kind}, piece long, open boolean, turns array<long>, roles array<string>, texts array<string>")), "conversation-pieces")


REPAIRED = ("blank long, duplicate long, truncated long, illegal long, cost long, first_role string, last_role string, turns array<long>, "
            "audit string, repaired array<struct<role:string,text:string>>")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation, or per piece of a long one, with its repaired turns and the edits that led to them.

    Columns: conv, piece (ascending within a conversation), the number of blank,
    duplicate and truncated turns (a turn's first fault counts) and of illegal pairs of
    neighbouring roles, the cost, the first and last role's initial, the original turn numbers,
    ``audit`` (the initials of Keep, Rerole, Delete and Insert in order) and
    ``repaired``.  Turns are ordered by number, NULL first, then role and text.  A NULL
    role or text counts as one space; rows without a conversation form one of their own.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    pieces = in_pieces(rows)
    kind = pieces.schema["conv"].dataType.simpleString()
    whole = pieces.filter(~F.col("open")).withColumns({
        "seen": F.array().cast("array<binary>"), "state": F.lit(0), "after": F.lit(0), "last": F.lit(True)})
    parts = pieces.filter("open")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (roles, texts) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                own = list({digest(role, text) for role, text in zip(roles, texts)})
                same = pa.array([i] * len(own), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(same), batch.column(1).take(same), pa.array(own, pa.binary())],
                                                 ["conv", "piece", "digest"])

    first = F.min("piece").over(Window.partitionBy("conv", "digest"))
    seen = parts.select("conv", "piece", "roles", "texts").mapInArrow(digests, f"conv {kind}, piece long, digest binary").withColumn(
        "first", first).filter("piece > first").groupBy("piece").agg(F.collect_list("digest").alias("seen"))
    parts = parts.join(seen, "piece", "left")

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [speculate(fault_codes(roles, texts, seen or [])[0])
                       for roles, texts, seen in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            before, last = zip(*answers) if answers else ([], [])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(x, pa.list_(pa.int32())) for x in (before, last))],
                                             ["conv", "piece", "before", "last_states"])

    def stitched(answers: pa.Table) -> pa.Table:
        """The true costs after each piece of a conversation, then the true state before it."""
        rows = sorted(answers.to_pylist(), key=lambda row: row["piece"])
        after = 0
        for row in reversed(rows):
            row["after"], after = after, row["before"][after]
        state = 0
        for row in rows:
            row["state"], state = state, row["last_states"][row["after"] * len(FOLLOWS) + state]
        return pa.table([pa.array([row["piece"] for row in rows], pa.int64()), *(
            pa.array([row[name] for row in rows], pa.int32()) for name in ("state", "after")), pa.array(
                [row is rows[-1] for row in rows], pa.bool_())], ["piece", "state", "after", "last"])

    answers = parts.select("conv", "piece", "roles", "texts", "seen").mapInArrow(
        answered, f"conv {kind}, piece long, before array<int>, last_states array<int>")
    true = answers.groupBy("conv").applyInArrow(stitched, "piece long, state int, after int, last boolean")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for roles, texts, seen, state, after, last in zip(*(batch.column(i).to_pylist() for i in range(3, 9))):
                codes, counts = fault_codes(roles, texts, seen or [])
                edits, end = forward(codes, backward(codes, VECTORS[after]), state)
                if last:
                    edits.append(closing(end))
                initials = [role[:1] for role in roles]
                audit, cut = "".join(edits), sum(code.isupper() and done[-1] != "D" for code, done in zip(codes, edits))
                cost = DELETE * audit.count("D") + INSERT * audit.count("I") + REROLE * audit.count("R") + TRUNCATED * cut
                rows.append((*counts.values(), sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])), cost,
                             initials[0], initials[-1], audit, repaired_turns(roles, texts, edits, state)))
            values = list(zip(*rows)) or [[]] * 9
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], *(pa.array(v, pa.int64()) for v in values[:5]), *(pa.array(v, pa.string()) for v in values[5:7]),
                batch.column(2), pa.array(values[7], pa.string()), pa.array(values[8], pa.list_(turn))], names)

    names = ["conv", "piece", *(column.split()[0] for column in REPAIRED.split(", "))]
    columns = ["conv", "piece", "turns", "roles", "texts", "seen", "state", "after", "last"]
    return whole.select(columns).mapInArrow(repaired, f"conv {kind}, piece long, {REPAIRED}").union(
        parts.join(true, "piece").select(columns).repartition("conv").sortWithinPartitions("conv", "piece").mapInArrow(
            repaired, f"conv {kind}, piece long, {REPAIRED}"))


def conversation_audits(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of each conversation.

    ``gaps`` counts the turn numbers missing between the first and the last, ``cost``
    is that of the edits; the digest is of the repaired turns as ``role:text`` lines.
    A digest needs its text in order, so the pieces of one conversation are read by
    one task, one after the other.
    """
    repaired, counts = repair_conversations(turns), ("blank", "duplicate", "truncated", "illegal", "cost")
    kind = repaired.schema["conv"].dataType.simpleString()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for batch in batches:
            for piece in batch.to_pylist():
                numbers = [turn for turn in piece["turns"] if turn is not None]
                lines = "".join(f"\n{turn['role']}:{turn['text']}" for turn in piece["repaired"]).encode("utf-8", "surrogatepass")
                if done and done[-1]["conv"] == piece["conv"]:
                    total = done[-1]
                    total["illegal"] += total["role"] + piece["first_role"] not in SOUND_PAIRS
                else:
                    total = {"conv": piece["conv"], "audit": [], "sha": hashlib.sha256(), "empty": True, "gaps": 0, "high": None,
                             **dict.fromkeys(counts, 0)}
                    done.append(total)
                for name in counts:
                    total[name] += piece[name]
                for number in numbers:
                    if total["high"] is not None and number > total["high"]:
                        total["gaps"] += number - total["high"] - 1
                    total["high"] = number
                total["sha"].update(lines[total["empty"]:])
                total["empty"] &= not lines
                total["role"] = piece["last_role"]
                total["audit"].append(piece["audit"])
            yield output(done[:-1], batch.schema.types[0])
            done = done[-1:]
        if done:
            yield output(done, batch.schema.types[0])

    def output(done: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([total["conv"] for total in done], id_type), *(
                pa.array([total[name] for total in done], pa.int64()) for name in ("gaps", *counts)),
            pa.array(["".join(total["audit"]) for total in done], pa.string()),
            pa.array([total["sha"].hexdigest() for total in done], pa.string())],
            ["conv_id", "gaps", *counts, "audit", "repaired_sha256"])

    return repaired.mapInArrow(summed, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                       "cost long, audit string, repaired_sha256 string")
