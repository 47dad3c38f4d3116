"""Connected components of an edge table, computed by recursive per-partition graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit, xxhash64

from loadloom.llm.rows import join_groups
from loadloom.llm.tables import materialize

LINKS_PER_TASK = 1_000_000


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.Table.from_batches(buffered)
        yield pa.record_batch(
            list(find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "component"],
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` of the materialized ``edges`` (``a``, ``b``) to its ``component``, the smallest reachable node.

    Each task processes about ``edges_per_task`` edges and assigns a local root to each endpoint. Conflicting roots
    for the same node become the edges of the next level. Edges are keyed by the endpoint with the larger hash, so
    even a chain shrinks by a third per level, and range-partitioned, so a high-degree node is spread across tasks.
    """
    edges = edges.select("a", "b")
    num_tasks = math.ceil(edges.count() / edges_per_task)
    if num_tasks <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _contract_edges, "node BIGINT, component BIGINT"
            )
        )

    hashes = [xxhash64(endpoint, lit(level)) for endpoint in ("a", "b")]
    partitioned = edges.repartitionByRange(num_tasks, greatest(*hashes), least(*hashes))
    roots = partitioned.mapInArrow(_contract_edges, "node BIGINT, component BIGINT")
    # A node has at most one row per task here, regardless of its degree.
    roots = materialize(
        roots.withColumn(
            "root", F.min("component").over(Window.partitionBy("node"))
        ).distinct()
    )
    nodes = roots.filter("component = root").select("node", "root")
    root_edges = materialize(
        roots.filter("component != root")
        .selectExpr("component AS a", "root AS b")
        .distinct()
    )

    root_components = connected_components(
        root_edges, edges_per_task, level + 1
    ).withColumnRenamed("node", "root")
    groups = (
        nodes.groupBy("root")
        .agg(count("*").alias("group_size"))
        .join(root_components, "root", "left")
    )
    return materialize(
        join_groups(nodes, groups, ["root"]).selectExpr(
            "node", "coalesce(component, root) AS component"
        )
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
