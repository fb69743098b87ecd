"""Iterative graph algorithms: connected components and chain resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.workspace import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node of the undirected edges ``(a, b)``.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): every node merges into its neighbour with the lowest hash, which shrinks any graph, including long
    chains, by a constant factor in expectation. Iterates until no edges remain. Each iteration is one
    aggregation and two joins, so adjacency lists are never collected.
    """
    with scratch_tables(edges.sparkSession, "graph") as checkpoint:
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                checkpoint(_merge_into_neighbours(edges, seed=len(mappings)))
            )
            edges = checkpoint(_contract_edges(edges, mappings[-1]))
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return materialize(labels, "components")


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(F.min_by("target", "hash").alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``(node, next)`` links to the terminal node (null ``next``) and return ``(node, end, hops)``.

    Every node must have exactly one row, and there must be no cycles. Uses pointer jumping: each iteration
    doubles the distance covered, so a chain of n links takes about log2(n) joins.
    """
    paths = links.select(
        "node",
        F.coalesce("next", "node").alias("end"),
        F.col("next").isNotNull().cast("int").alias("hops"),
        F.col("next").isNull().alias("arrived"),
    )
    while not paths.filter(~F.col("arrived")).isEmpty():
        next_paths = paths.toDF("end", "onward_end", "onward_hops", "onward_arrived")
        extended_paths = paths.join(next_paths, "end").select(
            "node",
            F.col("onward_end").alias("end"),
            (F.col("hops") + F.col("onward_hops")).alias("hops"),
            F.col("onward_arrived").alias("arrived"),
        )
        paths = materialize(extended_paths, "chains")
    return paths.drop("arrived")
