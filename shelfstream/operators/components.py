"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.groups import Lookup, lookup_join
from shelfstream.sources.scratch import materialize_as_table


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into its leader, the node with the lowest hash among itself and its neighbours.

    The first pass (seed 0) orders by node ID instead, which fully contracts any component whose nodes are all adjacent
    to its smallest node. Returns the node-to-leader mapping and the remaining edges between distinct leaders.
    """
    sort_keys = [
        F.struct(
            F.xxhash64(F.lit(seed), col) if seed else F.lit(0), F.col(col).alias("id")
        )
        for col in "ab"
    ]
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("lowest")
    )
    leaders = Lookup(
        endpoints.groupBy("node").agg(F.min("lowest")["id"].alias("leader")), ["node"]
    )
    with_source_leader = leaders.join(edges.toDF("node", "b"), spread_by="b").select(
        "b", "leader", "node"
    )
    contracted_edges = (
        leaders.join(
            with_source_leader.toDF("node", "other", "origin"), spread_by="origin"
        )
        .filter(F.col("leader") != F.col("other"))
        .select(
            F.least("leader", "other").alias("a"),
            F.greatest("leader", "other").alias("b"),
        )
    )
    # Use a table because a checkpoint retains the size estimate, which compounds across passes until planning stalls.
    return leaders.table, materialize_as_table(contracted_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (`node`, `component`) row per node of the undirected graph with edges (`a`, `b`).

    Each component is identified by one of its nodes. Each pass removes a constant fraction of the nodes, so even long
    chains need only a logarithmic number of passes. No single task holds all edges of a high-degree node.
    """
    edges = materialize_as_table(edges.select("a", "b").distinct())
    leaders_by_pass = []
    while not leaders_by_pass or edges.count():
        leaders, edges = _contract(edges, seed=len(leaders_by_pass))
        leaders_by_pass.append(leaders)
    labels = leaders_by_pass.pop().toDF("node", "component")
    for leaders in reversed(leaders_by_pass):
        labels = lookup_join(
            leaders,
            labels.toDF("leader", "component"),
            ["leader"],
            spread_by="node",
            how="left",
        )
        labels = labels.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels
