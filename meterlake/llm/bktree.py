"""Vectorized construction and search of BK-trees over 64-bit values, using Hamming distance.

Children are keyed by their distance from the parent. Each tree is stored as two arrays in
breadth-first order: the node values, and a bitmask per node in which bit d - 1 is set if the node
has a child at distance d. Siblings are sorted by distance, so child positions can be derived from
the masks alone. A forest stores its trees contiguously, with their node counts in ``tree_sizes``.
"""

from collections.abc import Iterator

import numpy as np

from meterlake.llm.arrays import concat_ranges, run_starts, sort_with_indices

# Entry d is the bitmask that selects the children at distances 1 to d.
_LOW_BIT_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)
_VISIT_BATCH_SIZE = 1 << 16


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values).astype(np.int64)


def build_forest(
    values: np.ndarray, tree_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree per contiguous, non-empty group of distinct values; return nodes and masks."""
    child_masks = np.zeros(len(values), np.uint64)
    tree_ids = np.repeat(np.arange(len(tree_sizes)), tree_sizes)
    pending = np.arange(len(values))
    subtree_keys = tree_ids
    levels = []
    while len(pending):
        # The first value in each subtree becomes its root, and the rest become its descendants.
        is_root = run_starts(subtree_keys)
        levels.append(pending[is_root])
        pending = pending[~is_root]
        parent_rank = is_root.cumsum()[~is_root] - 1
        parents = levels[-1][parent_rank]
        distances = _popcount(values[pending] ^ values[parents])
        np.bitwise_or.at(
            child_masks,
            parents,
            _LOW_BIT_MASKS[distances] ^ _LOW_BIT_MASKS[distances - 1],
        )
        subtree_keys, order = sort_with_indices(parent_rank * 65 + distances)
        pending = pending[order]
    order = np.concatenate(levels)
    order = order[sort_with_indices(tree_ids[order])[1]]
    return values[order], child_masks[order]


def search_forest(
    nodes: np.ndarray,
    child_masks: np.ndarray,
    tree_sizes: np.ndarray,
    probes: np.ndarray,
    probe_counts: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probes and their matches within ``radius``. Each tree has its own probes.

    By the triangle inequality, a probe at distance d from a node can only match in the subtrees at
    distances d - radius to d + radius, so all other subtrees are pruned.
    """
    child_counts = _popcount(child_masks)
    first_child = (
        child_counts.cumsum()
        - child_counts
        + np.repeat(np.arange(len(tree_sizes)), tree_sizes)
        + 1
    )
    stack = [(probes, np.repeat(tree_sizes.cumsum() - tree_sizes, probe_counts))]
    while stack:
        probes, node_indices = stack.pop()
        if len(node_indices) > _VISIT_BATCH_SIZE:
            stack.append((probes[_VISIT_BATCH_SIZE:], node_indices[_VISIT_BATCH_SIZE:]))
            probes = probes[:_VISIT_BATCH_SIZE]
            node_indices = node_indices[:_VISIT_BATCH_SIZE]
        values = nodes[node_indices]
        masks = child_masks[node_indices]
        distances = _popcount(probes ^ values)
        is_match = distances <= radius
        yield probes[is_match], values[is_match]
        skip_counts = _popcount(
            masks & _LOW_BIT_MASKS.take(distances - radius - 1, mode="clip")
        )
        visit_counts = (
            _popcount(masks & _LOW_BIT_MASKS.take(distances + radius, mode="clip"))
            - skip_counts
        )
        if visit_counts.any():
            stack.append(
                (
                    np.repeat(probes, visit_counts),
                    concat_ranges(
                        first_child[node_indices] + skip_counts, visit_counts
                    ),
                )
            )
