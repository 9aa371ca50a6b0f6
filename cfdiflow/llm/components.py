"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.session import stage

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it reaches.

    Alternates the large-star and small-star steps: each node hands its
    smallest neighbour to its other neighbours, first to larger, then to
    smaller ones, until all nodes point straight at their component's smallest
    node.  Takes about log(n) rounds.  A node of very many links is never
    gathered: the minimum is an aggregate and the links meet it in a join,
    which adaptive execution can split.  Every round is written to the shared
    folder, so a lost executor costs at most one round.

    Returns ``node, component``, one row per linked node, the smallest node of
    each component included.  Links of a node with itself and nulls are
    ignored; no links give no rows.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = stage(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    state = _summary(edges)
    for _ in range(MAX_ROUNDS):
        if state[0] == 0:
            break
        edges = stage(_small_star(_large_star(edges)), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    else:
        raise RuntimeError("connected components did not settle")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _summary(edges: DataFrame) -> tuple:
    """Count and order-free checksum, by which two rounds are compared."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).distinct()
