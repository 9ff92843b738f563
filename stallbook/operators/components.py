"""Connected components by randomized contraction.

Each iteration relabels the nodes by hash, assigns each node the minimum label in its neighbourhood, and merges
nodes with the same label. The graph shrinks by a constant factor in expectation, so even a long chain takes a
logarithmic number of progressively cheaper iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Here the neighbourhood includes every node reachable through the edges of one task,
not just adjacent nodes, which eliminates most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    xxhash64,
)

from stallbook.operators.skew import HotKeys, find_hot_keys, salted_join
from stallbook.session import checkpointed, register_pickle_by_value

# Approximate number of edges a task processes at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 2_000_000

register_pickle_by_value(__name__)


def with_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the bigint column `node` with `component`, the ID of the node's connected component.

    `edges` must have two bigint columns. `rows` is scanned twice, so it should be cheap to read.
    """
    edges = _simplify_edges(edges.toDF("a", "b"))
    label_maps = []
    while num_edges := edges.count():
        # Fuller chunks propagate labels further. Once the remaining edges fit in one chunk, the labels converge.
        num_partitions = math.ceil(num_edges / EDGES_PER_CHUNK)
        partitioned = edges.coalesce(num_partitions)
        if not label_maps:
            # Use all cores for the full graph. Range partitioning colocates a node's edges but still splits hubs.
            num_partitions = max(
                num_partitions, edges.sparkSession.sparkContext.defaultParallelism
            )
            partitioned = edges.repartitionByRange(num_partitions, "a", "b")
        label_maps.append(checkpointed(_lowest_visible(partitioned)))
        if num_partitions == 1:
            break
        hot_nodes = find_hot_keys(
            edges.select(explode(array("a", "b")).alias("node")), ["node"]
        )
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, label_maps[-1], hot=hot_nodes)
        edges = _simplify_edges(edges)
    if not label_maps:
        return rows.withColumnRenamed("node", "component")

    # Compose the label maps in reverse, smallest first, so that the large `rows` input is joined only once.
    composed_map = label_maps[-1]
    for num_iterations, earlier_map in enumerate(reversed(label_maps[:-1]), start=1):
        composed_map = checkpointed(
            _relabel_nodes(earlier_map, "name", composed_map, num_iterations)
        )
    return _relabel_nodes(
        rows, "node", composed_map, len(label_maps)
    ).withColumnRenamed("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, then checkpoint to truncate lineage between iterations."""
    normalized = edges.filter(col("a") != col("b")).select(
        least("a", "b"), greatest("a", "b")
    )
    return checkpointed(normalized.toDF("a", "b").distinct())


def _relabel_nodes(
    rows: DataFrame,
    column: str,
    label_map: DataFrame,
    num_iterations: int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    # Unmapped nodes are hashed once per iteration. xxhash64 is a permutation on a single bigint, so it cannot collide.
    fallback_label = col(column)
    for _ in range(num_iterations):
        fallback_label = xxhash64(fallback_label)
    joined = salted_join(
        rows,
        label_map.select("node", "name").toDF(column, "_new"),
        [column],
        "left",
        hot,
    )
    return joined.withColumn(column, coalesce("_new", fallback_label)).drop("_new")


def _lowest_visible(edges: DataFrame) -> DataFrame:
    chunk_size = EDGES_PER_CHUNK

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, chunk_size):
            a, b, labels_a, labels_b = (column.to_numpy() for column in chunk.columns)
            labels, first_idx, endpoints = np.unique(
                np.r_[labels_a, labels_b], return_index=True, return_inverse=True
            )
            roots = _find_component_roots(len(labels), *np.split(endpoints, 2))
            yield pa.record_batch(
                {"node": np.r_[a, b][first_idx], "name": labels[roots]}
            )

    labeled = edges.select(
        "a", "b", xxhash64("a").alias("name_a"), xxhash64("b").alias("name_b")
    )
    return (
        labeled.mapInArrow(contract_chunks, "node bigint, name bigint")
        .groupBy("node")
        .agg(F.min("name").alias("name"))
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given nodes 0..num_nodes-1 and edges (a[i], b[i])."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
