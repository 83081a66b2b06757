"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.operators.skew import salted_join
from solvara.sources.scratch import store

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with a (``left``, ``right``) edge to another node.

    A component is identified by one of its nodes. Each iteration assigns every node to the lowest-hashing node
    among itself and its neighbours, which shrinks any graph, including long chains, by a constant factor.
    Each iteration is materialised, and contraction continues until the remaining edge count fits in one task.
    """
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    edges = store(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )
    if edges.count() <= edges_per_task:
        return store(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node BIGINT, component BIGINT"
            )
        )

    min_hash_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), side), F.col(side).alias("node"))
            for side in ("left", "right")
        )
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        min_hash_endpoint.alias("offer"),
    )
    leaders = store(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        with_leader = salted_join(
            edges, leaders.withColumnRenamed("node", side), side, spread_by=other_side
        )
        edges = with_leader.select(other_side, F.col("leader").alias(side))
    leader_components = connected_components(
        edges, edges_per_task, seed + 1
    ).withColumnRenamed("node", "leader")
    labelled = salted_join(leaders, leader_components, "leader", spread_by="node")
    return store(
        labelled.select("node", F.coalesce("component", "leader").alias("component"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["left"], batch["right"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
