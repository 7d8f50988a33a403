"""Repaired conversations against a search over all repairs. All conversations are made up."""

import hashlib
import random
import re

from retentio.llm import conversation_repair
from retentio.llm.conversation_repair import Repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, copy string, repeated int"
PATTERN = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def all_repairs(rows, faults, done=(), cost=0, edits="", inserted=0):
    """Every repair with at most two insertions in a row, as (cost, edits, repaired turns)."""
    if not rows and PATTERN.fullmatch("".join(role[:1] for role, _ in done)):
        yield cost, edits, done
    if inserted < 2:
        for name in NAMES.values():
            yield from all_repairs(rows, faults, (*done, (name, "")), cost + 3, edits + "I", inserted + 1)
    if rows:
        (role, text), fault = rows[0], faults[0]
        yield from all_repairs(rows[1:], faults[1:], done, cost + 4, edits + "D")
        if fault not in ("blank", "duplicate"):
            price = cost + 3 * (fault == "truncated")
            yield from all_repairs(rows[1:], faults[1:], (*done, (role, text)), price, edits + "K")
            for name in NAMES.values():
                yield from all_repairs(rows[1:], faults[1:], (*done, (name, text)), price + 3, edits + "R")


def faults_of(rows):
    faults, seen = [], set()
    for role, text in rows:
        content = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not content else "duplicate" if (role, text) in seen else
                      "truncated" if content[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def test_cheapest_repair_is_found(spark):
    chance = random.Random(5)
    rows = []
    for conv_id in range(80):
        for turn in range(chance.randint(1, 3)):
            role = chance.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conv_id, turn * chance.randint(1, 2), role, chance.choice(["Yes.", "No!", "cut", " \t", None, "Why? "]), "x", 1))
    result = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(result) == 80
    for conv_id, got in result.items():
        ordered = sorted((r[1], r[2] or " ", r[3] or " ") for r in rows if r[0] == conv_id)
        turns = [r[1:] for r in ordered]
        faults = faults_of(turns)
        cost, edits, repaired = min(all_repairs(turns, faults))
        numbers = {r[0] for r in ordered}
        assert (got.cost, got.audit) == (cost, edits)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_rows_without_id_or_turn(spark):
    rows = [(None, None, "user", "Hi.", "", 0), (None, 2 ** 60 + 1, "assistant", "Hello.", "", 0), (4, None, "user", "Hi.", "", 0)]
    result = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (result[None].audit, result[None].gaps, result[4].audit, result[4].gaps) == ("KK", 0, "KI", 0)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_continue_on_disk(monkeypatch):
    monkeypatch.setattr(conversation_repair, "STEPS_IN_MEMORY", 40)
    repair, audit = Repair(), ""
    for turn in range(300):
        repair.add(turn, "assistant" if turn % 2 else "user", f"Turn {turn}.", False)
        audit += "K"
        if turn % 10 == 9:
            repair.add(turn, "user", " ", False)
            audit += "D"
    repair.add(300, "user", "Last.", False)
    assert repair.report()["audit"] == audit + "KI"
