"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from apptally.llm.tables import cut


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``links``; nodes of a component share a root.

    Each round every node moves to the lowest of itself and its neighbours, in
    a random order that is drawn anew per round, and the links move along. That
    removes a constant share of the nodes, so the rounds grow with the
    logarithm of the longest chain. Neighbours are only ever reduced to their
    lowest one, with a partial step before the shuffle, so a hub with very many
    links is no burden. Links of a node to itself add nothing; nulls are ignored.
    """
    a, b = F.col(left), F.col(right)
    graph = links.where(a != b).select(F.explode(F.array(
        F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b")))).alias("l")).select("l.*")
    graph = cut(graph.distinct())
    roots, turn = None, 0
    while roots is None or not graph.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        moves = cut(graph.groupBy("a").agg(F.min(order("b")).alias("low"))
                    .select("a", F.least("low", order("a"))["node"].alias("to")))
        if roots is None:
            roots = moves.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            step = moves.select(F.col("a").alias("root"), "to")
            roots = cut(roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        start, end = moves.toDF("a", "na"), moves.toDF("b", "nb")
        graph = cut(graph.join(start, "a").join(end, "b").where("na != nb")
                    .select(F.col("na").alias("a"), F.col("nb").alias("b")).distinct())
        turn += 1
    return roots
