"""Distributed connected components, without collecting edges to the driver.

Each task contracts a block of edges locally. Large-star and small-star steps then merge components
across blocks, in O(log^2 n) iterations at worst (Kiveris et al., "Connected components in
MapReduce and beyond", 2014). Every iteration is materialized in the shared scratch folder.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import salt_column, salted_join
from meterlake.sources.scratch import create_scratch_folder, ship_package, temporary

EDGE_SCHEMA = "node long, parent long"
_EDGE_BATCH_SIZE = 1 << 19


def connected_components(edges: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Return the ``root`` (smallest reachable node) of every ``node`` in ``edges``."""
    spark = edges.sparkSession
    ship_package(spark)
    with ExitStack() as cleanup_stack:
        while True:
            with temporary(edges, "links") as stored:
                cleanup_stack.close()
                blocks = stored.repartition(
                    max(1, math.ceil(stored.count() / block_size))
                )
                stars = blocks.mapInArrow(_contract_block, EDGE_SCHEMA)
                stars = stars.withColumn("salt", salt_column(spark, "node"))
                stars = cleanup_stack.enter_context(temporary(stars, "stars"))
            folder = create_scratch_folder(spark, "roots")
            roots = folder.store(_find_min_neighbours(stars))
            if roots.filter("torn").isEmpty():
                return roots.select("node", "root")
            cleanup_stack.callback(folder.discard)
            edges = _apply_star_steps(stars, roots)


def to_star_edges(pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Reduce node pairs to star edges, linking each node to the smallest in its component.

    Connectivity is preserved. Memory scales with the number of nodes, not the number of pairs.
    """
    buffer = [np.empty((2, 0), np.int64)]
    capacity = _EDGE_BATCH_SIZE
    for pair in pairs:
        buffer.append(np.stack(pair).view(np.int64))
        capacity -= len(pair[0])
        if capacity < 0:
            buffer = [_contract(np.hstack(buffer))]
            capacity = _EDGE_BATCH_SIZE
    return pa.record_batch(list(_contract(np.hstack(buffer))), ["node", "parent"])


def _contract(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    stars = np.stack([nodes, nodes[parents]])
    return stars[:, stars[0] != stars[1]]


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield to_star_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _find_min_neighbours(stars: DataFrame) -> DataFrame:
    """Find each node's smallest neighbour (including itself) and flag unconverged nodes.

    ``torn`` is true if a node has multiple parents, or is both a child and a parent.
    """
    endpoints = stars.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent", "salt"
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("root"),
        (F.min("parent") != F.max("parent")).alias("torn"),
        F.collect_set("salt").alias("salts"),
    )


def _apply_star_steps(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """Link each node to its parents' roots, then link it and those roots to the smallest one."""
    relinked = salted_join(stars, roots.withColumnRenamed("node", "parent"), "parent")
    # The set is bounded: after contraction, a node has at most one parent per block.
    parents = relinked.groupBy("node").agg(F.collect_set("root").alias("parents"))
    edges = parents.select(
        F.explode(F.array_append("parents", F.col("node"))).alias("node"),
        F.array_min("parents").alias("parent"),
    )
    return edges.filter("node != parent").distinct()
