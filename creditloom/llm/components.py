"""Connected components for graphs of any size and topology.

The graph is contracted until it fits in one task: each node merges into the node with the lowest random
priority among itself and its neighbours. Each iteration removes a constant fraction of the nodes (Łącki
et al., 2018) and uses only aggregations and joins that Spark can split, so high-degree nodes do not cause
task skew. The remaining edges are counted and processed in a single task only once they are within a fixed limit.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.operators.columns import derive_columns, summarize
from creditloom.operators.joins import left_join_lookup
from creditloom.storage import materialize

MAX_TASK_EDGES = 500_000


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the minimum ``smallest_id`` reachable from ``node`` via ``edges`` (a, b)."""
    roots = _find_roots(edges, max_task_edges)
    connected_nodes = materialize(
        roots.join(nodes.select("node", "smallest_id"), "node"), "linked"
    )
    component_ids = summarize(
        connected_nodes, ["root"], {"component_id": "min(smallest_id)"}
    )
    labelled_nodes = nodes.join(
        left_join_lookup(connected_nodes, component_ids, ["root"]).select(
            "node", "component_id"
        ),
        "node",
        "left",
    )
    return derive_columns(
        labelled_nodes, {"component_id": "coalesce(component_id, smallest_id)"}
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components each edge connects.

    On both input and output, ``labels[i]`` is the lowest index in the component that contains ``i``.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def _find_roots(edges: DataFrame, max_task_edges: int, iteration: int = 0) -> DataFrame:
    """Return (node, root) for every node with an edge to another node. Nodes in a component share one root."""
    distinct_edges = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    current_edges = materialize(distinct_edges, "edges")
    if current_edges.count() <= max_task_edges:
        return current_edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, root long"
        )

    endpoints = current_edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    priority_exprs = ", ".join(
        f"struct(xxhash64({endpoint}, {iteration}) AS lot, {endpoint} AS node)"
        for endpoint in "ab"
    )
    leaders = materialize(
        summarize(
            endpoints, ["node"], {"leader": f"min(least({priority_exprs})).node"}
        ),
        "leaders",
    )
    for endpoint in "ab":
        current_edges = (
            left_join_lookup(
                current_edges, leaders.toDF(endpoint, "leader"), [endpoint]
            )
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    leader_roots = _find_roots(current_edges, max_task_edges, iteration + 1).toDF(
        "leader", "root"
    )
    return materialize(
        left_join_lookup(leaders, leader_roots, ["leader"]).selectExpr(
            "node", "nvl(root, leader) AS root"
        ),
        "roots",
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch.column(endpoint).to_numpy() for endpoint in "ab"])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[labels]})
