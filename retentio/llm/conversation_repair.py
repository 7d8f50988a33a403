"""Repair of the structure of conversations with the fewest changes.

A sound conversation alternates between user and assistant, ends with the assistant and may
start with a system turn. Turns pass through in order while the cheapest repairs up to there are
carried along, one for each state in which the repaired conversation can be. What led to a state
is kept as one byte a turn and state, on disk once a conversation is long, and is followed back
at its end.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: States: nothing yet, or the last turn is of the system, the user or the assistant; and the
#: states that may follow each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COMPLETE = (NOTHING, ASSISTANT)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of each change; an undeleted truncated turn costs as much as an insertion.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
EDITS = "DKR"
#: Bytes of steps back that one conversation keeps in memory.
STEPS_IN_MEMORY = 1 << 20
REPORT_SCHEMA = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                 "repaired_sha256 string")


def insertions(state: int) -> Iterator[tuple[int, list[int]]]:
    """States after up to two inserted turns, with the roles inserted. More never pay."""
    inserted: list[int] = []
    yield state, inserted
    for _ in range(2):
        state = next(s for s in FOLLOWS[state] if s in ROLES)
        inserted = [*inserted, state]
        yield state, inserted


@lru_cache(maxsize=1 << 16)
def advance(costs: tuple, order: tuple, role: str, must_go: bool, truncated: bool) -> tuple[tuple, tuple, tuple]:
    """Carry the cheapest repairs over one turn.

    ``costs`` and ``order`` hold, for each state, the cost of its cheapest repair (``None`` if
    there is none) and the place of its edits among those of all states in ASCII order. Returns
    both after the turn, and for each state the state before, the inserted roles and the edit.

    Insertions belong to the turn after them. So the edits up to a turn end with what happened
    to that turn, none is the beginning of another, and their order never changes later.
    """
    best: list = [None] * 4
    for state, cost in enumerate(costs):
        if cost is None:
            continue
        for before, inserted in insertions(state):
            ways = [("D", before, DELETE)]
            if not must_go:
                ways += [("K", after, 0) for after in FOLLOWS[before] if STATE_OF.get(role) == after]
                ways += [("R", after, REROLE) for after in FOLLOWS[before] if after in ROLES]
            for edit, after, price in ways:
                total = cost + INSERT * len(inserted) + price + (TRUNCATED if truncated and edit != "D" else 0)
                way = (total, order[state], "I" * len(inserted) + edit, state, inserted, edit)
                if best[after] is None or way[:3] < best[after][:3]:
                    best[after] = way
    ranked = sorted(way[1:3] for way in best if way)
    return (tuple(way and way[0] for way in best), tuple(way and ranked.index(way[1:3]) for way in best),
            tuple(way and way[3:] for way in best))


class Repair:
    """The cheapest repairs of one conversation, up to the turns added so far."""

    def __init__(self):
        self.base, self.costs, self.order = 0, (0, None, None, None), (0, None, None, None)
        self.texts = [hashlib.sha256(), None, None, None]
        self.steps = tempfile.SpooledTemporaryFile(max_size=STEPS_IN_MEMORY)
        self.last_role, self.last_turn, self.first_turn, self.n_turns = None, None, None, 0
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}

    @staticmethod
    def _append(digest, state: int, turns: list[tuple[int, bytes]]):
        """The digest of a repaired conversation in ``state`` after some more turns."""
        digest = digest.copy()
        for after, turn in turns:
            digest.update(turn if state == NOTHING else b"\n" + turn)
            state = after
        return digest

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        content = text.rstrip(SPACE)
        fault = ("blank" if not content else "duplicate" if repeated else
                 "truncated" if content[-1] not in ".!?" else None)
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and (self.last_role[:1] + role[:1]) not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role

        costs, self.order, ways = advance(self.costs, self.order, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        least = min(c for c in costs if c is not None)
        self.base, self.costs = self.base + least, tuple(None if c is None else c - least for c in costs)
        texts, encoded = [], text.encode()
        for after, way in enumerate(ways):
            if way is None:
                texts.append(None)
                continue
            before, inserted, edit = way
            turns = [(state, f"{ROLES[state]}:".encode()) for state in inserted]
            if edit != "D":
                turns.append((after, (role if edit == "K" else ROLES[after]).encode() + b":" + encoded))
            texts.append(self._append(self.texts[before], before, turns) if turns else self.texts[before])
        self.texts = texts
        self.steps.write(bytes(way[0] | len(way[1]) << 2 | EDITS.index(way[2]) << 4 if way else 0 for way in ways))

    def _edits(self, state: int) -> str:
        """The edits that led to ``state``, followed back from the last turn to the first."""
        parts = []
        end = self.steps.tell()
        while end:
            start = max(0, end - STEPS_IN_MEMORY)
            self.steps.seek(start)
            block = self.steps.read(end - start)
            edits = []
            for at in range(len(block) - 4, -1, -4):
                step = block[at + state]
                edits.append(EDITS[step >> 4] + "I" * (step >> 2 & 3))
                state = step & 3
            parts.append("".join(edits)[::-1])
            end = start
        return "".join(reversed(parts))

    def report(self) -> dict:
        """Faults of the conversation and its cheapest repair."""
        cost, _, ending, state, after, inserted = min(
            (cost + INSERT * len(inserted), self.order[state], "I" * len(inserted), state, after, inserted)
            for state, cost in enumerate(self.costs) if cost is not None
            for after, inserted in insertions(state) if after in COMPLETE)
        text = self._append(self.texts[state], state, [(s, f"{ROLES[s]}:".encode()) for s in inserted])
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        audit = self._edits(state) + ending
        self.steps.close()
        return {"gaps": gaps, **self.counts, "cost": self.base + cost, "audit": audit, "repaired_sha256": text.hexdigest()}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row per ``conv_id``.

    Turns are taken by ``turn`` (nulls first), then ``role`` and ``text``; a null role or text
    counts as one space. The first fault of a turn counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text seen earlier in the conversation) or ``truncated`` (does not end
    with a full stop, exclamation or question mark). ``gaps`` counts missing turn numbers and
    ``illegal`` the neighbours whose roles may not follow each other.

    A repair keeps turns, gives them another role (R, 3), deletes them (D, 4; blank turns and
    duplicates must go) and inserts empty ones (I, 3); a truncated turn that stays costs 3 more.
    ``cost`` is the least total, ``audit`` the edits in order (K where a turn stays as it is), the
    first in ASCII order among equally cheap ones. ``repaired_sha256`` is taken of the repaired
    conversation, one line ``role:text`` a turn. It can be empty, if everything is deleted. Rows
    with a null ``conv_id`` form one conversation. An empty table gives an empty result.

    The turns of a conversation pass through one task one after the other, after one shuffle.
    Their texts are not kept, so memory does not grow with the conversation but for its audit.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (
        turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        # As text, so that pandas keeps nulls and large numbers apart.
        .select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("string").alias("turn"),
                "role", "text", (F.col("copy") > 1).alias("repeated"))
    )

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, repeated in zip(*(batch[name] for name in batch.columns)):
                if state is None or conv_id != current:
                    if state:
                        done.append({"conv_id": current, **state.report()})
                    current, state = conv_id, Repair()
                state.add(None if turn is None else int(turn), role, text, repeated)
            if done:
                yield pd.DataFrame(done)
        if state:
            yield pd.DataFrame([{"conv_id": current, **state.report()}])

    return ordered.mapInPandas(repair, f"conv_id string, {REPORT_SCHEMA}").withColumn("conv_id", F.col("conv_id").cast(kind))
