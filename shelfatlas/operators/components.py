"""Connected components of a graph by iterative contraction.

Each iteration splits the edges into partitions of bounded size. A task finds the components within its partition
and proposes the node with the lowest hash as each one's representative. Every node takes its lowest-hash proposal,
and nodes with the same representative are merged. Even if no partition contains a multi-edge path, each iteration
is expected to remove a constant fraction of the nodes, so the number of iterations grows with the logarithm of the
graph's size rather than with its diameter.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.operators.joins import Lookup, join_lookup
from shelfatlas.settings import TASK_ROWS
from shelfatlas.storage.scratch import IterationTable, checkpoint, store


def with_connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    node: str,
    keys: Sequence[str] = (),
    **totals: Column,
) -> DataFrame:
    """Add ``component``, the lowest node ID in the row's connected component, and the ``totals`` columns.

    ``node`` names the integer node ID column, and ``edges`` has the endpoints ``a`` and ``b``. Each group of
    ``keys`` is a separate graph. ``totals`` are aggregates over the rows of each component.
    """
    representatives = _find_representatives(
        edges.select(*keys, "a", "b"), list(keys)
    ).withColumnRenamed("node", node)
    labelled = join_lookup(nodes, representatives, [*keys, node], "left").withColumn(
        "leader", F.coalesce("leader", node)
    )
    labelled = checkpoint(labelled)
    components = labelled.groupBy(*keys, "leader").agg(
        F.min(node).alias("component"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return join_lookup(labelled, components, [*keys, "leader"]).drop("leader")


def _find_representatives(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Map each ``node`` that has an edge to ``leader``, the representative that uniquely identifies its component."""
    rows_per_task = TASK_ROWS.value(edges.sparkSession)
    mappings: list[DataFrame] = []
    iteration_table = IterationTable()
    while True:
        edges, metrics = iteration_table.replace_measured(
            edges.where("a != b"), n_edges=F.count("*")
        )
        if metrics["n_edges"] <= rows_per_task:
            break
        partitioned_edges = edges.repartitionByRange(
            math.ceil(metrics["n_edges"] / rows_per_task), *keys, "a", "b"
        )
        proposals = _propose_representatives(
            partitioned_edges, keys, salt=len(mappings)
        )
        mappings.append(
            store(
                proposals.groupBy(*keys, "node").agg(
                    F.min_by("leader", "priority").alias("leader")
                )
            )
        )
        edges = _contract_edges(edges, Lookup(mappings[-1], [*keys, "node"]), keys)

    representatives = _propose_representatives(
        edges.coalesce(1), keys, salt=len(mappings)
    ).drop("priority")
    for mapping in reversed(mappings):
        parents = mapping.selectExpr(*keys, "node AS origin", "leader AS node")
        resolved = join_lookup(parents, representatives, [*keys, "node"], "left")
        representatives = iteration_table.replace(
            resolved.selectExpr(
                *keys, "origin AS node", "coalesce(leader, node) AS leader"
            )
        )
    return representatives


def _contract_edges(
    edges: DataFrame, representatives: Lookup, keys: list[str]
) -> DataFrame:
    for end in ("a", "b"):
        edges = (
            representatives.join(edges.withColumnRenamed(end, "node"))
            .drop("node")
            .withColumnRenamed("leader", end)
        )
    return edges.selectExpr(*keys, "least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _propose_representatives(
    partitioned_edges: DataFrame, keys: list[str], salt: int
) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within each partition, with that hash as ``priority``."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        edges = pd.concat(frames)
        endpoints = pd.concat(
            [
                edges[keys].assign(node=edges[end], priority=edges[f"priority_{end}"])
                for end in ("a", "b")
            ],
            ignore_index=True,
        )
        node_indices = (
            endpoints.groupby(["priority", "node", *keys]).ngroup().to_numpy()
        )
        nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
        roots = nodes.iloc[label_components(*np.split(node_indices, 2), len(nodes))]
        yield nodes.assign(
            leader=roots["node"].to_numpy(), priority=roots["priority"].to_numpy()
        )

    hashed = partitioned_edges.withColumns(
        {f"priority_{end}": F.xxhash64(end, F.lit(salt)) for end in ("a", "b")}
    )
    return hashed.mapInPandas(
        label_partition,
        hashed.selectExpr(*keys, "a AS node", "a AS leader", "0L AS priority").schema,
    )


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the lowest node in their component, given the edges ``a[i]``-``b[i]``."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent
