"""Connected components by iterative local contraction.

Each task runs union-find on a bounded number of edges and assigns a root to each of its nodes.
Roots that share a node are connected by an edge in the next, smaller graph. No task needs all
edges of a node, so high-degree nodes and giant components add no extra cost per edge.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode

from almoner.llm.documents import split_batches
from almoner.operators.joins import salted_join
from almoner.storage import materialize, scratch_space

EDGES_PER_TASK = 500_000

_STAR_SCHEMA = "node bigint, root bigint"

# The multiplier is odd, so multiplying by any of its powers permutes the 64-bit integers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(
    adjacency_lists: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute (node, component) from rows of a bigint ``node`` and some of its ``neighbours``.

    Each component is identified by one of its nodes. Isolated nodes are omitted. Edges are reduced
    to spanning stars in the task that produces them, so dense clusters are never materialized.
    """

    def contract_adjacency_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "neighbours", edges_per_task):
            nodes = np.repeat(
                batch["node"].to_numpy(), batch["neighbours"].value_lengths()
            )
            yield _contract_to_stars(
                nodes, batch["neighbours"].flatten().to_numpy(), level=0
            )

    with scratch_space() as persist:
        stars, levels = (
            adjacency_lists.select("node", "neighbours").mapInArrow(
                contract_adjacency_lists, _STAR_SCHEMA
            ),
            [],
        )
        while True:
            roots = collect_set("root").alias("roots")
            node_roots = persist(
                stars.groupBy("node").agg(F.min("root").alias("parent"), roots)
            )
            levels.append(node_roots.select("node", "parent"))
            edges = node_roots.select("parent", explode("roots").alias("root"))
            edges = edges.where("root != parent")
            if not (n_edges := edges.count()):
                break
            repartitioned = edges.repartition(math.ceil(n_edges / edges_per_task))
            stars = repartitioned.mapInArrow(
                partial(_contract_edges, level=len(levels)), _STAR_SCHEMA
            )

        components = levels.pop().toDF("node", "component")
        for level in reversed(levels):
            joined = salted_join(
                level, components.toDF("parent", "component"), "parent", "left"
            )
            components = joined.select(
                "node", coalesce("component", "parent").alias("component")
            )
        return materialize(components)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield _contract_to_stars(
            edges["parent"].to_numpy(), edges["root"].to_numpy(), level
        )


def _contract_to_stars(src: np.ndarray, dst: np.ndarray, level: int) -> pa.RecordBatch:
    """Map each node of the edges to its root: the first node of its component in hash order.

    All tasks of a level use the same order. Changing it between levels makes long chains shrink by
    a constant factor each time, regardless of how their nodes are numbered.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    order = np.argsort(
        nodes.view(np.uint64) * np.uint64(pow(_HASH_MULTIPLIER, level + 1, 2**64))
    )
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)

    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
