"""Connected components, and clustering of rows linked transitively by shared keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.lookup import Lookup
from tallymill.scratch import materialize, materialize_with_metrics, stored

_STEPS_PER_ESTIMATE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its component.

    Edges are ``(high, low)`` with ``high >= low``. In each iteration every node takes its lowest
    neighbour as parent. An edge to the parent is then redirected to the grandparent, and any other
    edge to the parents of its endpoints (after Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components"). The edge count never grows, and path lengths halve until
    every component is a star graph. Each iteration is checkpointed.
    """
    high, low = F.col("high"), F.col("low")
    source = F.when(low == F.col("high_parent"), high).otherwise(F.col("high_parent"))
    new_high = F.greatest(source, "low_parent")
    new_low = F.least(source, "low_parent")
    is_changed = (new_high != high) | (new_low != low)

    edges, metrics = materialize_with_metrics(
        edges.filter(high != low).distinct(), moved=F.count("*")
    )
    iteration = 0
    while metrics["moved"]:
        iteration += 1
        edges = edges.filter(high != low).select(high, low)
        if iteration % _STEPS_PER_ESTIMATE == 0:
            edges = stored(edges)
        endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), low)
        parents = endpoints.groupBy("node").agg(
            F.min(low).alias("parent"), F.count("*").alias("degree")
        )
        parent_lookup = Lookup.of(parents, ["node"], "degree")
        for end, other_end in (("high", "low"), ("low", "high")):
            endpoint_lookup = parent_lookup.renamed(node=end, parent=f"{end}_parent")
            edges = endpoint_lookup.attach(edges, spread_by=other_end).drop("degree")
        grouped_edges = edges.groupBy(new_high.alias("high"), new_low.alias("low"))
        edges, metrics = materialize_with_metrics(
            grouped_edges.agg(F.bool_or(is_changed).alias("moved")),
            moved=F.count_if("moved"),
        )
    return edges.select(high.alias("node"), low.alias("root"))


def cluster_rows(rows: DataFrame, row_id: str, link_keys: Sequence[str]) -> DataFrame:
    """Return each unique ``row_id`` with its ``cluster`` (lowest member id) and ``cluster_size``.

    Rows that match on any link key are linked; nulls never match. To avoid generating all pairs,
    rows with the same first key collapse into one node, and each remaining key links its nodes to
    the lowest of them. Only nodes linked that way go through the connected components iteration.
    """
    first_key, *other_keys = link_keys
    rows = materialize(rows.select(row_id, *link_keys))
    joined = _build_shared_key_lookup(rows, first_key, row_id).attach(
        rows, spread_by=row_id, how="left"
    )
    nodes = joined.select(
        row_id,
        F.coalesce("_lowest", row_id).alias("node"),
        F.coalesce("_rows", F.lit(1)).alias("node_size"),
        *other_keys,
    )
    if not other_keys:
        return nodes.toDF(row_id, "cluster", "cluster_size")
    nodes = materialize(nodes)

    def build_edges(key: str) -> DataFrame:
        linked = _build_shared_key_lookup(nodes, key, "node").attach(
            nodes, spread_by=row_id
        )
        return linked.select(F.col("node").alias("high"), F.col("_lowest").alias("low"))

    roots = connected_components(reduce(DataFrame.union, map(build_edges, other_keys)))
    node_sizes = nodes.filter(F.col(row_id) == F.col("node")).select(
        "node", "node_size"
    )
    labelled = _build_cluster_lookup(roots, node_sizes).attach(
        nodes, spread_by=row_id, how="left"
    )
    return labelled.select(
        row_id,
        F.coalesce("root", "node").alias("cluster"),
        F.coalesce("total", "node_size").alias("cluster_size"),
    )


def _build_shared_key_lookup(df: DataFrame, key: str, id_col: str) -> Lookup:
    """Map each non-null key shared by several rows to its ``_lowest`` id and ``_rows`` count."""
    groups = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(id_col).alias("_lowest"), F.count("*").alias("_rows"))
    )
    return Lookup.of(groups.filter(F.col("_rows") > 1), [key], "_rows")


def _build_cluster_lookup(roots: DataFrame, node_sizes: DataFrame) -> Lookup:
    """Map each node to its cluster's ``root`` and ``total`` row count, excluding singletons."""
    root_self_loops = roots.select(F.col("root").alias("node"), "root").distinct()
    members = materialize(
        node_sizes.join(roots.union(root_self_loops), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("node_size") > 1))
        .withColumn("root", F.coalesce("root", "node"))
    )
    cluster_sizes = members.groupBy("root").agg(
        F.sum("node_size").alias("total"), F.count("*").alias("nodes")
    )
    labels = Lookup.of(cluster_sizes, ["root"], "nodes").attach(
        members, spread_by="node"
    )
    labels = labels.select("node", "root", "total", F.col("node_size").alias("_rows"))
    return Lookup.of(labels, ["node"], "_rows")
