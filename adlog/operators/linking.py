"""Linking device ids that appear together on events into one person.

The ids of each event are nodes, linked to each other; a person is a connected
component, keyed by its smallest id. Each event contributes a star (every id
linked to the event's smallest id) rather than all pairs, so an event with k
ids adds k - 1 edges.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few aggregations and joins over the edge table, the number of
rounds grows only with the logarithm of the component size, and no step holds a
whole component in one task. A shared id such as an all-zero advertising id
becomes a hub with many edges. The minimum of a neighbourhood is combined before
the shuffle and stored, so both sides of each join read stored tables; only then
can Spark's adaptive skew handling split the hub's rows over several tasks. The
edge table is stored after every round, which keeps plans short and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlog.functions.identity import device_ids
from adlog.sources.workspace import WorkTables

EDGES_PER_TASK = 500_000


def id_edges(log: DataFrame, compat: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` from the log: distinct ids, and star edges ``(src, dst)`` with ``dst < src``."""
    ids = log.select(F.array_distinct(device_ids(compat)).alias("ids")).where(F.size("ids") > 0)
    nodes = ids.select(F.explode("ids").alias("node")).distinct()
    starred = ids.where(F.size("ids") > 1).select(
        F.array_min("ids").alias("dst"), F.col("ids")
    )
    edges = starred.select(
        F.explode(F.filter("ids", lambda x: x != F.col("dst"))).alias("src"), "dst"
    ).distinct()
    return nodes, edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _large_star(edges: DataFrame, tables: WorkTables, tasks: int) -> DataFrame:
    """Links every neighbour larger than a node to the smallest of the node's neighbourhood."""
    both = _both_ways(edges)
    smallest = tables.store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), tasks)
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, tables: WorkTables, tasks: int) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smallest = tables.store(edges.groupBy("src").agg(F.min("dst").alias("m")), tasks)
    return (
        edges.join(smallest, "src")
        .select(F.explode(F.array("src", "dst")).alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, tasks: int) -> bool:
    """True when every node has at most one parent and no parent has a parent."""
    parents = edges.groupBy("src").agg(F.count(F.lit(1)).alias("k"))
    several = parents.where(F.col("k") > 1).select("src")
    chained = edges.select(F.col("dst").alias("src")).join(edges.select("src"), "src", "left_semi")
    return several.coalesce(tasks).isEmpty() and chained.coalesce(tasks).isEmpty()


def component_parents(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: each linked node but the smallest of its component, with that smallest node.

    ``edges`` holds pairs ``(src, dst)`` in any direction, repeats and self-links allowed. Rounds
    go on until nothing changes; each ends in a stored table, and older ones are deleted.
    """
    tables = WorkTables(edges.sparkSession, "linking")
    ends = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = tables.store(ends.where(F.col("src") != F.col("dst")).distinct())
    # Rounds over few edges would mostly start tasks, so the number of tasks follows the edges.
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, -(-current.count() // EDGES_PER_TASK))
    while not _is_star_forest(current, tasks):
        larger = tables.store(_large_star(current, tables, tasks), tasks)
        current = tables.store(_small_star(larger, tables, tasks), tasks)
        tables.discard(keep=1)
    return current


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node with the smallest node of its component."""
    parent = component_parents(edges).select(F.col("src").alias("node"), F.col("dst").alias("parent"))
    return nodes.join(parent, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("component")
    )


def linked_devices(log: DataFrame, compat: bool = False) -> DataFrame:
    """``(device_id, person_key, group_size)`` for every distinct device id of the log."""
    nodes, edges = id_edges(log, compat)
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    # Every component has a size, but only a left join is left out by Spark when the size is not used.
    return components.join(sizes, "component", "left").select(
        F.col("node").alias("device_id"), F.col("component").alias("person_key"), "group_size"
    )
