"""Connected components by iterative graph contraction, implemented as joins and aggregations over the edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    when,
    xxhash64,
)

from tenurekit.operators.joins import fits_broadcast, lookup_join, lookup_joins
from tenurekit.runtime import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the (node, other) edge list that has a neighbour.

    A component is identified by one of its nodes. Each iteration relabels every node with the highest-ranked node in
    its neighbourhood and drops the resulting self-loops. Every second iteration ranks by a new hash, which shrinks any
    graph by a constant factor in expectation.
    """
    remaining_edges = stage(
        edges.select("node", "other").filter("node <> other"), "links"
    )
    leader_mappings = []
    while not remaining_edges.isEmpty():
        leader_mappings.append(
            stage(_select_leaders(remaining_edges, len(leader_mappings)), "leaders")
        )
        remaining_edges = stage(
            _contract_edges(remaining_edges, leader_mappings[-1]), "links"
        )

    components = (
        leader_mappings.pop()
        if leader_mappings
        else remaining_edges.toDF("node", "component")
    )
    for leaders in reversed(leader_mappings):
        relabelled = lookup_join(
            leaders, components.toDF("component", "later"), ["component"]
        )
        components = stage(
            relabelled.select(
                "node", coalesce("later", "component").alias("component")
            ),
            "components",
        )
    return components


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(column: str) -> Column:
        return xxhash64(column, lit(iteration)) if iteration % 2 else col(column)

    symmetric_edges = edges.union(edges.select("other", "node"))
    top_neighbours = symmetric_edges.groupBy("node").agg(
        max_by("other", rank("other")).alias("best")
    )
    leader = when(rank("best") > rank("node"), col("best")).otherwise(col("node"))
    return top_neighbours.select("node", leader.alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    lookups = [
        (leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
        for endpoint in ("node", "other")
    ]
    relabelled = lookup_joins(edges, lookups, fits_broadcast(leaders), "inner").filter(
        "node_leader <> other_leader"
    )
    return relabelled.select(
        least("node_leader", "other_leader").alias("node"),
        greatest("node_leader", "other_leader").alias("other"),
    ).distinct()
