"""Repair of conversation structure: the cheapest edits that make roles take turns.

A sound conversation has an optional system row and then pairs of user and assistant, or no row at all.  Rows can be kept,
given the role user or assistant (1), deleted (2) or inserted without text (5).  Blank and repeated rows must go; a row that
breaks off costs 5 more if it stays.  Of the cheapest edits, those whose initials in order, the *audit*, come first count.

The edits are found by divide and conquer in linear space.  Four states tell what may come next.  Costs from the start to each
state and from each state to the end meet in the middle of the conversation; the best crossing, on ties that with the
least audit, splits it into two halves that are solved alike.  (An insertion never wins, as it is cheaper to delete the row that it would
pair up with; all best audits thus have one letter a row and can be ordered while they grow.)

Only role, faults and a digest of each row are gathered by conversation.  Texts are streamed past the finished audit
in a second pass, so even a conversation with a large share of all rows needs only a few bytes a row in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.textops import pick
from shelfcast.session import ship_by_value

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What each state accepts and the state that follows: at the start, after system, after user, after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
DONE = {0: 0, 3: 0}
#: Role initials, and the faults of a row; a row's code is 4 x fault + initial.
INITIALS, SOUND, BLANK, DUPLICATE, BROKEN = "sua?", 0, 1, 2, 3
END = 16
SPACE = " \t\n\x0b\x0c\r"
#: Repairs that a task remembers, as most short conversations are alike, and their greatest length.
REMEMBERED, SHORT = 1 << 16, 64

ship_by_value(__name__)


def _spoken(state: int) -> str:
    """The role, user or assistant, that may follow."""
    return "a" if state == 2 else "u"


def _steps(code: int) -> list[tuple[int, int, int, str]]:
    """Ways past a row: (state before, state after, cost, audit); past the end only insertions are left."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    fault, initial = divmod(code, 4)
    for start in range(4):
        state, cost, audit = start, 0, ""
        for _ in range(3):
            ways = [(state, 0, "")] if code == END else [(state, DELETE, "D")]
            if code != END and fault in (SOUND, BROKEN):
                more = TRUNCATED if fault == BROKEN else 0
                ways.append((NEXT[state][_spoken(state)], REROLE + more, "R"))
                if INITIALS[initial] in NEXT[state]:
                    ways.append((NEXT[state][INITIALS[initial]], more, "K"))
            for after, price, letter in ways:
                best[start, after] = min(best.get((start, after), (99, "")), (cost + price, audit + letter))
            state, cost, audit = NEXT[state][_spoken(state)], cost + INSERT, audit + "I"
    return [(s, t, *way) for (s, t), way in best.items()]


STEPS = [_steps(code) for code in range(END + 1)]


def _forward(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """Per state the cost of getting there, and the place of its audit among those of the four states."""
    best = {start: (0, 0)}
    for code in codes:
        found: dict[int, tuple[int, int, str]] = {}
        for s, t, price, letters in STEPS[code]:
            if s in best:
                way = (best[s][0] + price, best[s][1], letters)
                if t not in found or way < found[t]:
                    found[t] = way
        order = sorted({way[1:] for way in found.values()})
        best = {t: (way[0], order.index(way[1:])) for t, way in found.items()}
    return best


def _backward(codes: bytes, goal: dict[int, int]) -> dict[int, int]:
    """Per state the cost of getting from there to the goal."""
    for code in reversed(codes):
        found: dict[int, int] = {}
        for s, t, price, _ in STEPS[code]:
            if t in goal:
                found[s] = min(found.get(s, price + goal[t]), price + goal[t])
        goal = found
    return goal


def _audit(codes: bytes, start: int, goal: dict[int, int]) -> str:
    if len(codes) == 1:
        return min((price + goal[t], letters) for s, t, price, letters in STEPS[codes[0]] if s == start and t in goal)[1]
    half = len(codes) // 2
    left, right = _forward(codes[:half], start), _backward(codes[half:], goal)
    crossing = min((cost + right[s], order, s) for s, (cost, order) in left.items() if s in right)[2]
    return _audit(codes[:half], start, {crossing: 0}) + _audit(codes[half:], crossing, goal)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, given the codes of its rows."""
    codes += bytes([END])
    return _backward(codes, DONE)[0], _audit(codes, 0, DONE)


FACTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Conversation:
    """What is known of a conversation while its rows pass."""

    def __init__(self, conv_id: int | None):
        self.id, self.codes, self.seen = conv_id, bytearray(), set()
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.before = ""

    def add(self, turn: int | None, initial: str, fault: int, digest: bytes) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        if fault != BLANK and digest in self.seen:
            fault = DUPLICATE
        self.seen.add(digest)
        self.illegal += self.before != "" and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.codes.append(4 * fault + INITIALS.index(initial if initial in "sua" else "?"))

    def facts(self, known: dict[bytes, tuple[int, str]]) -> tuple:
        codes = bytes(self.codes)
        cost, audit = known.get(codes) or cheapest_edits(codes)
        if len(codes) <= SHORT and len(known) < REMEMBERED:
            known[codes] = cost, audit
        faults = [sum(c // 4 == fault for c in codes) for fault in (BLANK, DUPLICATE, BROKEN)]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.id, gaps, *faults, self.illegal, cost, audit


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Facts of each conversation from its sorted rows."""
    current, known = None, {}
    for batch in batches:
        done = []
        for conv_id, *row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault", "digest")]):
            if current is None or conv_id != current.id:
                if current:
                    done.append(current.facts(known))
                current = _Conversation(conv_id)
            current.add(*row)
        yield _facts_batch(done)
    if current:
        yield _facts_batch([current.facts(known)])


def _facts_batch(rows: list[tuple]) -> pa.RecordBatch:
    names, kinds = zip(*[f.split() for f in FACTS.split(", ")])
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == "string" else pa.int64()) for c, k in zip(columns, kinds)], names=list(names))


def _rows(conversations: DataFrame) -> DataFrame:
    """The rows with what the repair needs to know of them; a null role or text reads as one space."""
    rows = pick(conversations, "conv_id", "turn", "role", "text").withColumns(
        {"role": F.coalesce("role", F.lit(" ")), "text": F.coalesce("text", F.lit(" "))})
    ink = F.rtrim("text", F.lit(SPACE))
    fault = F.when(ink == "", BLANK).when(F.right(ink, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(BROKEN)
    return rows.withColumns({
        "initial": F.substring("role", 1, 1), "fault": fault,
        "digest": F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))})


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its rows by turn, nulls first; rows of one turn by role and digest."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def audits(conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit of every conversation; see ``FACTS`` for the columns.

    ``gaps`` counts the turns missing between the first and the last; of a row's faults only the first counts (blank, duplicate of an
    earlier row, truncated); ``illegal`` counts neighbours whose roles do not take turns.
    """
    return _in_order(_rows(conversations).drop("text")).mapInArrow(_judge, FACTS)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str, str, str]]:
    """Facts of the conversation, edit, role and text of every row that is left; one without role ends a conversation."""
    names = {"u": "user", "a": "assistant"}
    facts, at, state = None, 0, 0

    def insertions() -> Iterator[tuple[dict, str, str, str]]:
        nonlocal at, state
        while facts["audit"][at:at + 1] == "I":
            role = _spoken(state)
            at, state = at + 1, NEXT[state][role]
            yield facts, "I", names[role], ""

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                if facts:
                    yield from insertions()
                    yield facts, "", "", ""
                facts, at, state = row, 0, 0
                continue
            yield from insertions()
            edit, at = facts["audit"][at], at + 1
            if edit != "D":
                initial = row["initial"] if edit == "K" else _spoken(state)
                state = NEXT[state][initial]
                yield facts, edit, row["role"] if edit == "K" else names[initial], row["text"]
    if facts:
        yield from insertions()
        yield facts, "", "", ""


def _with_audits(conversations: DataFrame) -> DataFrame:
    """All rows in order, each conversation led by its facts."""
    rows = _rows(conversations).select("conv_id", "turn", "role", "digest", "initial", "text")
    return _in_order(rows.unionByName(audits(conversations), allowMissingColumns=True), F.col("audit").isNull())


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, edit, role, text), places from 0; inserted rows have an empty text.

    ``conversations`` has conv_id, turn, role and text, each of which may be null; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for facts, edit, role, text in _edited(batches):
            if edit:
                rows.append((facts["conv_id"], place, edit, role, text))
            place = place + 1 if edit else 0
            if len(rows) == 1000:
                yield batch(rows)
                rows = []
        yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    return _with_audits(conversations).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """``audits`` with ``repaired_sha256``, the digest of the repaired rows as ``role:text`` lines.

    Conversations are those with a row; a conversation that loses all rows has the digest of an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, done = [f.split()[0] for f in FACTS.split(", ")], []
        total, first = hashlib.sha256(), True
        for facts, edit, role, text in _edited(batches):
            if edit:
                total.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
                continue
            done.append((tuple(facts[n] for n in names), total.hexdigest()))
            total, first = hashlib.sha256(), True
            if len(done) == 10_000:
                yield batch(done)
                done = []
        yield batch(done)

    def batch(done: list[tuple]) -> pa.RecordBatch:
        return _facts_batch([facts for facts, _ in done]).append_column("repaired_sha256", pa.array([d for _, d in done], pa.string()))

    return _with_audits(conversations).mapInArrow(run, FACTS + ", repaired_sha256 string")
