"""Repairing conversations whose turns were lost, emptied, cut off, repeated or given the wrong role.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn. The cheapest
edits that lead there are found backwards: from the end of a conversation, a vector holds the cost of
finishing from each state of that rule. Vectors that differ by a constant lead to the same choices, so only a
few distinct ones exist, and a table built once says how each block of turns changes each of them. Whole blocks are then looked up,
and opened again only to tell the cost behind every single turn, from which the edits follow in reading order.
"""

from __future__ import annotations

import hashlib
import itertools
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\f\r"
#: What an edit costs; an unfinished turn costs ``UNFINISHED`` more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
#: Turns per entry of the block table.
BLOCK = 3
#: States: at the start, after a system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COSTS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
#: Initials that a state allows next, with the state they lead to.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert at the end of a conversation, by the state it is left in.
CLOSING = {START: [], SYSTEM: ["user", "assistant"], USER: ["assistant"], ASSISTANT: []}
#: A turn's class is 0 if it must go, else 1 to 4 by its role's initial, and 4 more if it is unfinished.
INITIALS = "sua"
CLASSES = 9


def _after_insert(state: int) -> int:
    """The only turn that can be inserted: an assistant's after a user's, else a user's."""
    return ASSISTANT if state == USER else USER


def _choices(state: int, turn: int):
    """Ways to deal with a turn, least letter first: ``letter, cost, next state``; an insert leaves the turn waiting."""
    yield "D", DELETE, state
    yield "I", INSERT, _after_insert(state)
    if turn:
        extra = UNFINISHED if turn > 4 else 0
        initial = (INITIALS + "?")[(turn - 1) % 4]
        if initial in NEXT[state]:
            yield "K", KEEP + extra, NEXT[state][initial]
        yield "R", REROLE + extra, _after_insert(state)


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost to finish from each state before ``turn``, given the costs after it."""
    costs = [min(c + after[to] for letter, c, to in _choices(s, turn) if letter != "I") for s in range(4)]
    for _ in range(2):  # an insert may help another one
        costs = [min(c, INSERT + costs[_after_insert(s)]) for s, c in enumerate(costs)]
    return tuple(costs)


class Blocks:
    """The distinct cost vectors, less their smallest entry, and how each block of turns changes them."""

    def __init__(self):
        end = (0, 2 * INSERT, INSERT, 0)
        self.vectors, steps = [end], []
        for v in self.vectors:  # grows until no turn leads to a new vector
            row = []
            for turn in range(CLASSES):
                costs = _before(turn, v)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in self.vectors:
                    self.vectors.append(costs)
                row.append(self.vectors.index(costs))
            steps.append(row)
        #: For each block, read backwards: by vector behind it, the vector behind each turn, and the one before the block.
        self.table: dict[bytes, list[tuple[bytes, int]]] = {}
        for n in range(1, BLOCK + 1):
            for block in itertools.product(range(CLASSES), repeat=n):
                row = []
                for v in range(len(self.vectors)):
                    behind = []
                    for turn in block:
                        behind.append(v)
                        v = steps[v][turn]
                    row.append((bytes(behind), v))
                self.table[bytes(block)] = row

    def behind(self, turns: bytes, vector: int = 0) -> tuple[bytes, int]:
        """Turns in backward order: the vector behind each of them, and the one before them all."""
        found = []
        for at in range(0, len(turns), BLOCK):
            inside, vector = self.table[turns[at:at + BLOCK]][vector]
            found.append(inside)
        return b"".join(found), vector

    @cache
    def edits(self, state: int, turn: int, vector: int) -> tuple[str, list, int]:
        """The cheapest edits up to and including a turn, the alphabetically first of equals.

        Returns their letters, the role each one gives (None where it stays), and the state then.
        """
        after, letters, roles = self.vectors[vector], "", []
        while not letters or letters[-1] == "I":
            costs = _before(turn, after)
            letter, state = next((letter, to) for letter, c, to in _choices(state, turn)
                                 if c + (costs if letter == "I" else after)[to] == costs[state])
            letters += letter
            roles.append(ROLES[state] if letter in "IR" else None)
        return letters, roles, state


@cache
def _blocks() -> Blocks:
    return Blocks()  # under 1 MB, the same for all data


def find_faults(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conversation, turn, role, text, copy, fault`` for every turn; ``fault`` is ``blank``, ``duplicate``, ``truncated`` or null.

    A text is blank without a visible character, a duplicate if its role said the same before, and truncated if it doesn't end
    in ``.``, ``!`` or ``?``. The first of these counts. A null role or text is one space. Turns are in the
    order of their number (null first), role and text; ``copy`` counts equal role and text.
    """
    one_space = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role, text)]
    df = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                      *(c.alias(n) for c, n in zip(one_space, ("role", "text"))))
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    # all of a conversation goes to one task, which reads it as a sorted stream and never holds it whole
    df = df.repartition("conversation").withColumn("copy", F.row_number().over(same))
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    return df.withColumn("fault", fault)


def _turn_class() -> Column:
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    return F.when(F.col("fault").isin("blank", "duplicate"), 0).when(F.col("fault") == "truncated", kind + 4).otherwise(kind)


def repair_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that make every conversation sound at the least cost: one row per edit, in order of ``place`` from 0.

    ``edit`` is ``K`` (keep), ``R`` (give the other role), ``D`` (delete) or ``I`` (insert an empty turn). ``role`` and ``text`` are
    those after the edit, ``found_role`` the role before; an inserted turn has no ``turn``, ``found_role`` or ``fault``. The
    repaired conversation is every row but those with ``D``. Blank and repeated turns always go. Of equally
    cheap repairs the one whose letters come first in the alphabet is taken.

    Rows without a conversation form one conversation. Faults and the order of turns: see :func:`find_faults`. Other
    columns are dropped. A conversation of any length is read as a stream, first from its end and then from its start.
    """
    def weigh(batches):
        blocks, current, vector = _blocks(), (), 0
        for batch in batches:
            keys, classes = batch.column("conversation").to_pylist(), bytes(batch.column("class").to_pylist())
            behind, last, at = [], [False] * len(keys), 0
            for key, rows in itertools.groupby(keys):
                n = sum(1 for _ in rows)
                if (key,) != current:
                    current, vector, last[at] = (key,), 0, True
                inside, vector = blocks.behind(classes[at:at + n], vector)
                behind.append(inside)
                at += n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(b"".join(behind)), pa.int32()), pa.array(last, pa.bool_())],
                names=[*batch.schema.names, "behind", "last"])

    def edit(batches):
        blocks, state, place = _blocks(), START, 0
        for batch in batches:
            rows, letters, places, roles = [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("class", "behind", "last"))
            for row, (kind, behind, last) in enumerate(zip(*columns)):
                found, given_roles, state = blocks.edits(state, kind, behind)
                if last:
                    closing = CLOSING[state]
                    found, given_roles = found + "I" * len(closing), given_roles + closing
                rows += [row] * len(found)
                letters += found
                roles += given_roles
                places += range(place, place + len(found))
                state, place = (START, 0) if last else (state, place + len(found))
            taken = pa.Table.from_batches([batch]).take(pa.array(rows, pa.int64()))
            edits = pa.array(letters, pa.string())
            new = pc.equal(edits, "I")

            def unless_new(name):
                return pc.if_else(new, pa.scalar(None, taken[name].type), taken[name])
            yield from pa.table({
                "conversation": taken["conversation"], "place": pa.array(places, pa.int64()), "edit": edits, "turn": unless_new("turn"),
                "found_role": unless_new("role"), "role": pc.coalesce(pa.array(roles, pa.string()), taken["role"]),
                "text": pc.if_else(new, pa.scalar("", taken["text"].type), taken["text"]), "fault": unless_new("fault")}).to_batches()

    df = find_faults(turns, conversation, turn, role, text).select("*", _turn_class().alias("class"))
    ids, numbers = (df.schema[c].dataType.simpleString() for c in ("conversation", "turn"))
    given = f"conversation {ids}, turn {numbers}, role string, text string, copy int, fault string, class int"
    order = ["turn", "role", "text", "copy"]
    backward = df.sortWithinPartitions("conversation", *(F.desc_nulls_last(c) for c in order))
    weighed = backward.mapInArrow(weigh, given + ", behind int, last boolean")
    forward = weighed.sortWithinPartitions("conversation", *(F.asc_nulls_first(c) for c in order))
    return forward.mapInArrow(edit, f"conversation {ids}, place long, edit string, turn {numbers}, found_role string, role string, "
                                    "text string, fault string")


class _Summary:
    """One conversation's counts, letters and digest, taken up edit by edit."""

    def __init__(self):
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit, self.digest, self.between = [], hashlib.sha256(), ""
        self.turn = self.initial = None

    def add(self, letter, turn, found_role, role, text, fault) -> None:
        self.audit.append(letter)
        self.counts["cost"] += COSTS[letter]
        if fault:
            self.counts[fault] += 1
            self.counts["cost"] += UNFINISHED if fault == "truncated" and letter != "D" else 0
        if letter != "I":
            initial = found_role[:1]
            self.counts["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        if turn is not None:
            self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        if letter != "D":
            self.digest.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"

    def row(self) -> tuple:
        return *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`: its faults, the repair's cost and letters, and a digest of the result.

    ``gaps`` counts the missing turn numbers between the first and the last, ``illegal`` the neighbouring turns whose roles
    don't follow one another in a sound conversation. ``repaired_sha256`` is that of the ``role:text`` of each turn left, joined by
    line feeds. Texts are digested as they stream by; only the letters of a conversation are held.
    """
    ids = edits.schema["conversation"].dataType.simpleString()
    out = T.StructType.fromDDL(f"conversation {ids}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                               "audit string, repaired_sha256 string")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        schema = to_arrow_schema(out)

        def rows_of(done):
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), schema)], schema=schema)

        current, summary = None, None
        for batch in batches:
            done = []
            keys, *columns = (batch.column(c).to_pylist() for c in ("conversation", "edit", "turn", "found_role", "role", "text", "fault"))
            for key, *edit in zip(keys, *columns):
                if summary is None or key != current:
                    if summary:
                        done.append((current, *summary.row()))
                    current, summary = key, _Summary()
                summary.add(*edit)
            if done:
                yield rows_of(done)
        if summary:
            yield rows_of([(current, *summary.row())])

    return edits.repartition("conversation").sortWithinPartitions("conversation", "place").mapInArrow(run, out)
