"""Structure repair of conversations: the cheapest edits that give an optional system turn and then user and assistant in turn.

Turns arrive in order and move a Viterbi search over four states.  Its survivors
are the tips of a tree of edits, each edit counting those that follow it.  As soon
as all survivors descend from one edit, that edit is settled and leaves the tree,
so a conversation of any length needs memory only for what is still open.
Survivors are kept in the order of their whole open edits, which settles ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import ship_package

INSERT, DELETE, KEEP, REROLE = "Insert", "Delete", "Keep", "Rerole"
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after one more turn; from the start, a system turn may be kept as well.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

_WHITE = " \t\n\x0b\x0c\r"
_BATCH = 2000


def _with_inserts(survivors: tuple[tuple[int, int], ...]) -> dict[int, tuple[int, int, str]]:
    """Cost, survivor and inserts by which each state is reached without another turn."""
    reached = {state: (cost, place, "") for place, (state, cost) in enumerate(survivors)}
    for _ in range(2):
        for state, (cost, place, edits) in list(reached.items()):
            offer = cost + INSERT_COST, place, edits + "I"
            reached[NEXT[state]] = min(offer, reached.get(NEXT[state], offer))
    return reached


@lru_cache(maxsize=100_000)
def next_survivors(survivors: tuple[tuple[int, int], ...], initial: str, fault: str | None
                   ) -> tuple[int, tuple[tuple[int, int, int, str], ...]]:
    """What one turn does to the survivors, given as (state, cost) in the order of their edits.

    Returns the least cost, and for each new survivor its state, its cost above the
    least, the survivor it comes from and the initials of its new edits.  Edits of
    two survivors differ before either ends, so their order settles ties between them.
    """
    found: dict[int, tuple[int, int, str]] = {}

    def offer(state: int, *way: int | str) -> None:
        found[state] = min(way, found.get(state, way))

    for state, (cost, place, edits) in _with_inserts(survivors).items():
        offer(state, cost + DELETE_COST, place, edits + "D")
        if fault not in (BLANK, DUPLICATE):
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
            offer(NEXT[state], cost + REROLE_COST, place, edits + "R")
            if initial == ROLES[NEXT[state]][0]:
                offer(NEXT[state], cost, place, edits + "K")
            if initial == "s" and state == START:
                offer(SYSTEM, cost, place, edits + "K")
    # After an assistant turn all may follow that may follow a system turn, or the start but for a system turn, which costs 2 to delete.
    for state, lead in ((START, DELETE_COST), (SYSTEM, 0)):
        if state in found and found[state][0] > found[ASSISTANT][0] + lead:
            del found[state]
    least = min(cost for cost, *_ in found.values())
    ordered = sorted((place, edits, state, cost - least) for state, (cost, place, edits) in found.items())
    return least, tuple((state, cost, place, edits) for place, edits, state, cost in ordered)


class Edit:
    """One edit of the tree; ``heirs`` are the live edits that follow it."""

    __slots__ = ("before", "heirs", "initial", "state", "turn")

    def __init__(self, before: Edit | None, initial: str, state: int, turn: tuple | None):
        self.before, self.initial, self.state, self.turn, self.heirs = before, initial, state, turn, []
        if before:
            before.heirs.append(self)


class Repair:
    """The search over one conversation.  ``add`` and ``finish`` yield the edits that are settled, in order."""

    def __init__(self) -> None:
        self.root = Edit(None, "", START, None)
        self.tips, self.survivors, self.cost = [self.root], ((START, 0),), 0

    def _grown(self, tip: Edit, edits: str, turn: tuple | None, state: int) -> Edit:
        for initial in edits:
            after = NEXT[tip.state] if initial == "I" else state
            tip = Edit(tip, initial, after, None if initial == "I" else turn)
        return tip

    def _settled(self, tips: list[Edit]) -> Iterator[Edit]:
        for tip in self.tips:
            while not tip.heirs and tip not in tips and tip.before:
                tip.before.heirs.remove(tip)
                tip = tip.before
        self.tips = tips
        while len(self.root.heirs) == 1:
            self.root = self.root.heirs[0]
            self.root.before = None
            yield self.root

    def add(self, turn: tuple, role: str, fault: str | None) -> Iterator[Edit]:
        least, moves = next_survivors(self.survivors, role[:1] if role[:1] in "sua" else "", fault)
        self.cost += least
        self.survivors = tuple((state, cost) for state, cost, _, _ in moves)
        return self._settled([self._grown(self.tips[place], edits, turn, state) for state, _, place, edits in moves])

    def finish(self) -> Iterator[Edit]:
        reached = _with_inserts(self.survivors)
        cost, place, edits = min(reached[state] for state in (START, ASSISTANT) if state in reached)
        self.cost += cost
        return self._settled([self._grown(self.tips[place], edits, None, ASSISTANT)])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns by conversation and in order, with the first ``fault`` of each.

    One shuffle by conversation serves the search for duplicates and the order.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")), "present")
    said_before = Window.partitionBy("conv_id", "role", "text", "present").orderBy(F.asc_nulls_first("turn"))
    end = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    return filled.repartition("conv_id").withColumn("nth", F.row_number().over(said_before)).withColumn(
        "fault", F.when(end == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED),
    ).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "nth").select(
        "conv_id", "turn", "role", "text", "fault", "present")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repaired(edit: Edit) -> tuple[str | None, str]:
    """Role and text after an edit; the role is NULL where the turn goes."""
    _, _, role, text, *_ = edit.turn or (None, None, None, "")
    return {"D": None, "K": role}.get(edit.initial, ROLES.get(edit.state)), text


_EDITS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                    ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())])
_NAMES = {name[0]: name for name in (INSERT, DELETE, KEEP, REROLE)}


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, turns in _conversations(batches):
            for position, edit in enumerate(_edits(Repair(), turns)):
                turn = edit.turn or (None,) * 5
                yield conv_id, position, _NAMES[edit.initial], turn[1], turn[4], *_repaired(edit)
    return _batches(rows(), _EDITS)


def _edits(repair: Repair, turns: Iterator[tuple]) -> Iterator[Edit]:
    for turn in turns:
        if turn[5]:
            yield from repair.add(turn, turn[2], turn[4])
    yield from repair.finish()


_AUDITS = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audited(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        faults, illegal, before = dict.fromkeys((None, BLANK, DUPLICATE, TRUNCATED), 0), 0, None
        first = last = None
        distinct = 0

        def counted() -> Iterator[tuple]:
            nonlocal illegal, before, first, last, distinct
            for row in turns:
                if row[5]:
                    _, turn, role, _, fault, _ = row
                    faults[fault] += 1
                    illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                yield row

        repair, initials, digest, gap = Repair(), [], hashlib.sha256(), ""
        for edit in _edits(repair, counted()):
            initials.append(edit.initial)
            role, text = _repaired(edit)
            if role is not None:
                digest.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
        gaps = last - first + 1 - distinct if distinct else 0
        return (conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, repair.cost,
                "".join(initials), digest.hexdigest())

    return _batches((audited(conv_id, turns) for conv_id, turns in _conversations(batches)), _AUDITS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order: ``conv_id, position, edit, turn, fault, role, text``.

    A repaired conversation is its rows with a role, by ``position``: an optional
    system turn, then user and assistant turns in pairs.  Roles count by their
    initials.  Keeping a turn is free, another role costs 1, deleting a turn 2,
    inserting an empty one 5, and leaving a truncated turn in 5.  Blank turns and
    those whose role and text came before must go.  Of equally cheap repairs the
    one whose edits' initials come first in the alphabet is taken.

    Turns go by ``turn``, NULL first, then by role and text.  NULL roles and texts
    are one space.  Rows with a NULL ``conv_id`` form one conversation, and an empty
    table has no edits.
    """
    ship_package(turns.sparkSession)
    return ordered_turns(turns.withColumn("present", F.lit(True))).mapInArrow(
        _edit_rows, "conv_id long, position long, edit string, turn long, fault string, role string, text string")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, turns by fault, ``illegal`` neighbours, and the repair's cost,
    edits (initials) and text (digest of ``role:text`` lines).

    Repairs are those of :func:`repair_conversations`.  Conversations listed in
    ``conversations`` have a row even without turns: zeros and empty strings.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("present"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("present", F.lit(False)), True)
    counts = ", ".join(f"{name} long" for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"))
    return ordered_turns(rows).mapInArrow(_audit_rows, f"conv_id long, {counts}, audit string, repaired_sha256 string")
