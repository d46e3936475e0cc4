"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.common import stored


def forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node to the smallest node of its component; they join what ``u``-``v`` join.

    At most one link per node comes back, however many links go in.
    """
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    label = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _forests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    u = v = np.empty(0, np.int64)
    for frame in frames:
        u, v = forest(np.concatenate([u, frame["u"].to_numpy()]), np.concatenate([v, frame["v"].to_numpy()]))
    yield pd.DataFrame({"u": u, "v": v})


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has long columns ``u`` and ``v``. Returns ``id`` and
    ``component_id`` for every id that has a link to another one and isn't the
    smallest of its component itself; all others are their own component.

    Each step links neighbours to the smallest id around a node, first larger
    neighbours, then smaller ones. The steps end when the links no longer
    change; their number grows with the logarithm of the longest chain. Only
    sums reach the driver. A node with very many links is a large key of plain
    joins, which adaptive execution splits.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("u", "v").union(edges.select(F.col("v"), F.col("u"))) if larger else edges
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = both.join(least, "u")
        if larger:
            return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))

    def turned(edges: DataFrame) -> DataFrame:
        return (
            edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        )

    edges = stored(turned(links.select("u", "v").mapInPandas(_forests, "u long, v long")), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = state
        edges = stored(turned(star(turned(star(edges, True)), False)), "links")
