"""Connected components of a link table, and of the links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.sources.sinks import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left[i]`` and ``right[i]`` for every ``i``.

    ``labels[x]`` is the smallest index in the group of ``x``, before and after.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            upper = parent[parent]
            if (upper == parent).all():
                break
            parent = upper
        labels = parent[labels]


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them and itself.

    ``links`` runs from the larger node ``a`` to the smaller ``b``. With ``both_ways`` only
    larger neighbours are moved; otherwise a node and its smaller neighbours are. Links are merged,
    not broadcast: their columns compress so well that a small file can hold very many.
    """
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least.hint("merge"), "a")
    if both_ways:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return pairs.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for nodes that have a smaller
    one in their component; nodes that are absent are their own component.

    ``links`` has the columns ``a`` and ``b``. Large-star and small-star steps alternate
    until the links no longer change, in a number of rounds that grows with the logarithm
    of the component size. Each round is written to shared storage, so a lost executor
    costs at most one round.
    """
    current = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = materialize(_hook(_hook(current, True), False), "component-links")
