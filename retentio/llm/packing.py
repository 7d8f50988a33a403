"""Packing of token pieces into training sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so the histogram of lengths describes
any corpus in a few thousand numbers, and the packing is planned on it:

1. Linear grouping: large lengths are sorted and cut into groups of equal cardinality, and
   every length is rounded up to the largest of its group. Few sizes remain.
2. Combinations of these sizes that fill a sequence best are chosen one after another, each
   used as often as its groups allow.
3. The real pieces take the places of the rounded ones, which leaves more room, and small
   pieces go where they fit best.

The pieces then find their places by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.sources.sinks import materialize

#: Pieces of one length that are ranked together in a task.
RANKED = 20_000


class _Stock:
    """Pieces of one group, given out from the longest to the shortest."""

    def __init__(self, lengths: list[tuple[int, int]]):
        self.lengths = lengths
        self.size = max(length for length, _ in lengths)
        self.count = sum(n for _, n in lengths)

    def take(self, wanted: int) -> list[tuple[int, int]]:
        self.count -= wanted
        taken = []
        while wanted:
            length, n = self.lengths.pop(0)
            if n > wanted:
                self.lengths.insert(0, (length, n - wanted))
            taken.append((length, min(n, wanted)))
            wanted -= min(n, wanted)
        return taken


def _fullest(stocks: list[_Stock], capacity: int) -> list[tuple[_Stock, int]]:
    """The combination that holds the largest size left and fills a sequence best.

    ``stocks`` runs from the largest size down. The sums within reach are the bits of a whole
    number, one such number for each size considered.
    """
    first, room = stocks[0], capacity - stocks[0].size
    within = (1 << room + 1) - 1
    reach, steps = 1, []
    for stock in stocks:
        if stock.size > room:
            continue
        available = min(stock.count - (stock is first), room // stock.size)
        before = reach
        for _ in range(available):
            reach |= (reach << stock.size) & within
        if reach != before:
            steps.append((stock, before))
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    used = {id(first): (first, 1)}
    for stock, before in reversed(steps):
        times = 0
        while not before >> total & 1:
            total -= stock.size
            times += 1
        if times:
            used[id(stock)] = (stock, times + used.get(id(stock), (stock, 0))[1])
    return list(used.values())


def _group(large: list[tuple[int, int]], groups: int) -> list[_Stock]:
    """Groups of equal cardinality of (length, count) pairs that run from the longest down."""
    quota = -(-sum(n for _, n in large) // groups)
    stocks, current, filled = [], [], 0
    for length, n in large:
        while n:
            part = min(n, quota - filled)
            current.append((length, part))
            n, filled = n - part, filled + part
            if filled == quota:
                stocks.append(_Stock(current))
                current, filled = [], 0
    return stocks + ([_Stock(current)] if current else [])


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 1000, small: float = 0.125) -> list[tuple[int, list[int]]]:
    """Sequences for ``histogram[length]`` pieces of each length, as (number, lengths) pairs:
    so many sequences hold pieces of these lengths, in this order."""
    lengths = sorted(((length, n) for length, n in histogram.items() if n), reverse=True)
    stocks = _group([x for x in lengths if x[0] > small * capacity], groups) if lengths else []
    open_sequences: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has room for r tokens

    def add(number: int, held: list[int]) -> None:
        nonlocal rooms
        room = capacity - sum(held)
        open_sequences[room].append((number, held))
        rooms |= 1 << room

    while stocks:
        chosen = _fullest(stocks, capacity)
        number = min(stock.count // times for stock, times in chosen)
        places = [stock.take(number) for stock, times in chosen for _ in range(times)]
        while places[0]:
            alike = min(place[0][1] for place in places)
            add(alike, [place[0][0] for place in places])
            for place in places:
                length, n = place.pop(0)
                if n > alike:
                    place.insert(0, (length, n - alike))
        stocks = [stock for stock in stocks if stock.count]
        for stock in stocks:
            stock.size = stock.lengths[0][0]

    for length, n in lengths:
        if length > small * capacity:
            continue
        while n:
            fitting = rooms >> length
            room = length + (fitting & -fitting).bit_length() - 1 if fitting else capacity
            number, held = open_sequences[room].pop() if fitting else (n, [])
            if fitting and not open_sequences[room]:
                rooms ^= 1 << room
            each = min(room // length, n)
            filled = min(number, n // each)
            if fitting and number > filled:
                add(number - filled, held)
            add(filled, held + [length] * each)
            n -= filled * each
    return [sequence for room in sorted(open_sequences) for sequence in open_sequences[room]]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most
    ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns are
    carried along, but for any that have the names of the new ones. Every row gets a place, repeated ones too, and the pieces of a sequence
    follow each other without a gap from offset 0. An empty table gives an empty result.
    """
    stored = materialize(pieces, "token-pieces")
    # One row per length, so at most ``capacity``.
    histogram = {row[0]: row[1] for row in stored.groupBy("length").count().collect()}
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    # Runs of pieces of one length: first rank, first sequence, offset.
    runs, ranked, sequence = [], defaultdict(int), 0
    for number, held in plan_packing(histogram, capacity):
        offset = 0
        for length in held:
            runs.append((length, ranked[length], sequence, offset))
            ranked[length] += number
            offset += length
        sequence += number
    runs.sort()
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for length, rank in frames:
            run = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
            yield pd.DataFrame({"sequence_id": table[run, 2] + rank.to_numpy() - table[run, 1], "offset": table[run, 3]})

    # Frequent lengths are ranked in parts, each of which starts where the one before ends.
    parts = F.get(F.lit([-(-histogram.get(length, 0) // RANKED) or 1 for length in range(capacity + 1)]),
                  F.col("length").cast("int"))
    carried = F.struct(*(F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset"))).alias("carried")
    dealt = stored.select("doc_id", "piece", "length", carried, F.pmod(F.xxhash64("doc_id", "piece"), parts).cast("int").alias("part"))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    rank = F.row_number().over(within) - 1
    return (
        dealt.withColumn("within", rank).join(first, ["length", "part"])
        .withColumn("at", place("length", F.col("within") + F.col("first")))
        .select("carried.*", "at.sequence_id", "at.offset")
    )
