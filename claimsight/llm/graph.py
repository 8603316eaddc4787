"""Connected components of an edge table, and the same for a few edges inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.session import checkpointed, scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame, written once as Parquet below the session's shared checkpoint folder."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)`` but the components' own.

    A component is named by its smallest node, which has no row itself. Alternating star
    contraction: neighbours larger than a node, then smaller ones, move to the smallest
    neighbour, until only stars are left. That takes a logarithmic number of rounds, each of
    them a few joins and minima, so a node with very many neighbours is no single group.
    """
    edges = checkpointed(edges.where("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = checkpointed(small.union(lowest).distinct())


def local_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` after the classes at the given index pairs have been joined.

    ``labels[i]`` is the smallest index of i's class; start with ``arange``.
    """
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, labels[left], low)
        np.minimum.at(new, labels[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new[left], new[right]):
            return new
        labels = new
