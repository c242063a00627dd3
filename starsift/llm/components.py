"""Connected components for graphs of any size, computed with iterative joins over materialized tables."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.joins import join_lookup
from starsift.plans.reuse import materialize
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

EDGE_SCHEMA = "node bigint, target bigint"

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``target``. The smallest node itself gets no row.

    Each iteration contracts the edges within each partition, then points every node at its grandparent and moves
    its other edges to its parent, where the parent is its smallest neighbour. The edge count never grows, chains
    shrink geometrically with each iteration, and no component has to fit in a single task.
    """
    endpoints_sql = "if(target = parent, node, parent), coalesce(beyond, target)"
    rewire_exprs = [
        f"greatest({endpoints_sql}) AS node",
        f"least({endpoints_sql}) AS target",
        "target != parent OR beyond IS NOT NULL AS moved",
    ]
    while True:
        edges = materialize(edges.mapInArrow(_contract_edges, EDGE_SCHEMA))
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        joined = join_lookup(edges, parents, ["node"], "inner", salt_by=["target"])
        joined = join_lookup(
            joined,
            parents.toDF("target", "beyond"),
            ["target"],
            "left",
            salt_by=["node"],
        )
        rewired_edges = materialize(joined.selectExpr(*rewire_exprs))
        if rewired_edges.filter("moved").isEmpty():
            # Deduplicate, since several partitions may contain the same final edge.
            return edges.distinct()
        edges = rewired_edges.drop("moved")


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["target"]]))
        edge_count += len(batch)
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield build_star_edges(*np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield build_star_edges(*np.hstack(buffer))
