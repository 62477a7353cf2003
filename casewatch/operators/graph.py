"""Forest roots and connected components via iterative joins, truncating lineage each iteration."""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from casewatch.functions.columns import zero_if_null
from casewatch.operators.joins import prepare_skew_join
from casewatch.scratch import as_table, materialize


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping. The ``node`` to ``parent`` edges must be acyclic.

    Returns ``node``, ``root`` and ``hops`` for every node that has a parent. Each iteration doubles
    the distance covered, so a million-node chain takes 20 iterations. The edges are read twice.
    """
    first_hops = parents.select("node", "parent", lit(1).cast("bigint"), lit(True))
    ancestors = first_hops.toDF("node", "root", "hops", "open")
    jump_exprs = [
        "node",
        coalesce("next_root", "root").alias("root"),
        (col("hops") + zero_if_null("next_hops")).alias("hops"),
        coalesce("next_open", lit(False)).alias("open"),
    ]
    checkpoint_funcs = cycle([materialize, materialize, materialize, as_table])
    while True:
        next_ancestors = prepare_skew_join(
            ancestors.toDF("root", "next_root", "next_hops", "next_open"), "root"
        )
        ancestors = next(checkpoint_funcs)(
            ancestors.join(next_ancestors, "root", "left").select(*jump_exprs)
        )
        if ancestors.filter("open").isEmpty():
            return ancestors.drop("open")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected ``src``/``dst`` edge list with its smallest reachable node.

    Returns ``node`` and ``component``, omitting nodes that are their own label. Each iteration
    merges every node into its smallest neighbour, so two iterations at least halve the node count.
    """
    forests = []
    remaining_edges = as_table(_canonicalise_edges(edges))
    while not forests or not remaining_edges.isEmpty():
        min_neighbours = (
            remaining_edges.groupBy("src").agg(F.min("dst")).toDF("node", "parent")
        )
        roots = find_forest_roots(min_neighbours)
        node_mapping = roots.select("node", col("root").alias("parent"))
        forests.append(node_mapping)
        # Deduplicate: repeated edges compress so well that Spark would not detect the join skew.
        src_relabelled_edges = _relabel(remaining_edges, "src", node_mapping).distinct()
        remaining_edges = as_table(
            _canonicalise_edges(_relabel(src_relabelled_edges, "dst", node_mapping))
        )
    if len(forests) > 1:
        roots = find_forest_roots(reduce(DataFrame.unionByName, forests))
    return roots.select("node", col("root").alias("component"))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node``, even if isolated, with its ``component`` and component ``size``."""
    members = connected_components(edges)
    # Materialise the sizes so they enter the join through a plain shuffle, which lets Spark split
    # the skewed partition of a giant component.
    sizes = materialize(
        members.groupBy("component").agg((count("*") + 1).alias("size"))
    )
    roots = sizes.withColumn("node", col("component"))
    connected_nodes = members.join(sizes.hint("merge"), "component").unionByName(roots)
    return nodes.join(connected_nodes.hint("merge"), "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _relabel(edges: DataFrame, endpoint_col: str, node_mapping: DataFrame) -> DataFrame:
    return (
        edges.join(
            node_mapping.toDF(endpoint_col, "parent").hint("merge"),
            endpoint_col,
            "left",
        )
        .withColumn(endpoint_col, coalesce("parent", endpoint_col))
        .filter(col("src") != col("dst"))
        .drop("parent")
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("src") != col("dst"))
        .select(greatest("src", "dst").alias("src"), least("src", "dst").alias("dst"))
        .distinct()
    )
