"""Near-duplicate detection with SimHash fingerprints and sharded BK-trees.

A single BK-tree of 64-bit fingerprints visits about n^0.8 nodes per search. To reduce that cost,
the bits are split into blocks, and each combination of a few blocks is used as a shard key. Two
fingerprints within the search radius match on at least one key and therefore share a shard, so no
pair is missed. Each shard is indexed by one tree, or by several if it is oversized.

The trees are broadcast if their measured size is within a threshold. Otherwise, a shuffle join
sends each tree only to the tasks that probe it. Texts are read once and never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm.bktree import build_forest, search_forest
from meterlake.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from meterlake.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    apply_dedup_decisions,
    salt_column,
    salted_join,
)
from meterlake.llm.texts import to_object_array, map_texts
from meterlake.sources.scratch import materialize, ship_package, temporary

SEED = 42
_SHINGLE_BATCH_SIZE = 60_000  # Keeps per-bit counts within uint16
_TREE_SCHEMA = (
    "shard long, piece long, pieces long, nodes array<long>, masks array<long>"
)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **search_options
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (the smallest id in its group), ``group_size``, ``kept`` and ``text_hash`` (of the raw text).

    Exactly one row per group is kept: the one with the smallest id, or one of them on a tie. Null
    ids sort last, and a group with only null ids has a null ``component_id``. Texts with no words,
    including nulls, have a zero fingerprint and are clustered normally. Other columns are not read,
    and empty input yields empty output. ``search_options`` are passed to ``cluster_fingerprints``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    spark = docs.sparkSession
    fingerprints = docs.select(
        "doc_id",
        map_texts(docs, partial(_compute_fingerprints, shingle_words), "long").alias(
            "node"
        ),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    )
    fingerprints = materialize(fingerprints, "fingerprints").withColumn(
        "salt", salt_column(spark, "row")
    )
    # Deduplicate here so that every step before the final join processes each fingerprint once.
    unique_fingerprints = fingerprints.groupBy("node").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "row")).alias(
            "first"
        ),
        F.count("*").alias("copies"),
        F.collect_set("salt").alias("row_salts"),
    )
    unique_fingerprints = materialize(unique_fingerprints, "fingerprint_classes")
    components = cluster_fingerprints(
        unique_fingerprints.select("node"), max_distance, **search_options
    )

    clustered = unique_fingerprints.join(components, "node").withColumn(
        "salt", salt_column(spark, "node")
    )
    component_stats = clustered.groupBy("root").agg(
        F.min("first").alias("keeper"),
        F.sum("copies").alias("members"),
        F.collect_set("salt").alias("salts"),
    )
    stats_by_node = salted_join(
        components.withColumn("salt", salt_column(spark, "node")),
        component_stats,
        "root",
    )
    decisions = unique_fingerprints.join(stats_by_node, "node", "left").select(
        "node",
        F.coalesce("keeper", "first").alias("keeper"),
        F.coalesce("members", "copies").alias("group_size"),
        F.col("row_salts").alias("salts"),
    )
    return salted_join(fingerprints, decisions, "node").select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with only their original columns."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, **options))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    tree_size: int = 2048,
    key_blocks: int | None = None,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the component ``root`` for each distinct fingerprint ``node`` that has a neighbour.

    The tuning options affect how the work is distributed, not the result. ``tree_size`` is the
    target size when splitting oversized shards. ``key_blocks`` is the number of blocks in a shard
    key, and defaults to the value with the lowest estimated cost for the input size.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    ship_package(fingerprints.sparkSession)
    num_fingerprints = fingerprints.count()
    masks = shard_masks(
        max_distance, key_blocks or _choose_key_blocks(num_fingerprints, max_distance)
    )
    partitions = _partition_fingerprints(fingerprints, masks, tree_size)
    with temporary(partitions.mapInArrow(_build_trees, _TREE_SCHEMA), "trees") as trees:
        # Each piece probes its own tree and the trees of later pieces in the same shard.
        target_pieces = F.explode(F.sequence("piece", F.col("pieces") - 1))
        probes = trees.select(
            "shard", target_pieces.alias("piece"), F.col("nodes").alias("probes")
        )
        size_bytes = 16 * num_fingerprints * len(masks) + 64 * trees.count()
        searches = probes.repartition("shard", "piece").join(
            broadcast_if_small(trees, size_bytes, broadcast_bytes), ["shard", "piece"]
        )
        return connected_components(
            searches.mapInArrow(partial(_search_trees, max_distance), EDGE_SCHEMA)
        )


def shard_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that values within ``max_distance`` match under at least one."""
    num_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = np.array(list(map(sum, combinations(blocks, key_blocks))), np.uint64)
    return masks.view(np.int64).tolist()


def _choose_key_blocks(num_fingerprints: int, max_distance: int) -> int:
    def estimate_cost_per_fingerprint(key_blocks: int) -> float:
        num_blocks = max_distance + key_blocks
        shard_size = num_fingerprints / 2 ** (64 * key_blocks / num_blocks)
        # Shuffling a fingerprint to one more shard costs about as much as visiting 50 nodes.
        return math.comb(num_blocks, key_blocks) * (50 + shard_size**0.8)

    return min(range(1, 65 - max_distance), key=estimate_cost_per_fingerprint)


def _partition_fingerprints(
    fingerprints: DataFrame, masks: list[int], tree_size: int
) -> DataFrame:
    shard_keys = (
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    )
    sharded = fingerprints.select(
        "node", F.explode(F.array(*shard_keys)).alias("shard")
    )
    piece_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("pieces")
    )
    oversized = materialize(piece_counts.filter("pieces > 1"), "crowded_shards")
    sharded = sharded.join(
        broadcast_if_small(oversized, 32 * oversized.count()), "shard", "left"
    )
    return (
        sharded.fillna({"pieces": 1})
        .groupBy("shard", F.pmod(F.xxhash64("node"), "pieces").alias("piece"), "pieces")
        .agg(F.collect_set("node").alias("nodes"))
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, sizes = _flatten_lists(batch["nodes"])
        nodes, masks = (
            pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), array.view(np.int64))
            for array in build_forest(values, sizes)
        )
        key_columns = batch.drop_columns("nodes")
        yield key_columns.append_column("nodes", nodes).append_column("masks", masks)


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (nodes, sizes), (masks, _) = _flatten_lists(batch["nodes"]), _flatten_lists(
            batch["masks"]
        )
        yield to_star_edges(
            search_forest(nodes, masks, sizes, *_flatten_lists(batch["probes"]), radius)
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in to_object_array(texts)
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash: the bits that are set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
