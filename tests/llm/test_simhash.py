import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from meterlake.llm.bktree import build_forest, search_forest
from meterlake.llm.components import EDGE_SCHEMA, connected_components
from meterlake.llm.frames import create_local_dataframe
from meterlake.llm.queries import near_duplicate_groups
from meterlake.llm.simhash import find_near_duplicates, cluster_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(left: int, right: int, radius: int = 4) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


def find_connected_components(edges) -> dict[int, set[int]]:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_duplicates(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in docs]
    components = find_connected_components(
        (a, b)
        for _, a in fingerprints
        for _, b in fingerprints
        if within_hamming_distance(a, b)
    )
    result = []
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        min_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        result.append((doc_id, f"{fingerprint:016x}", min_id, len(member_ids)))
    return result


VALUES = st.sets(
    st.integers(0, 255) | st.integers(2**64 - 256, 2**64 - 1), min_size=1, max_size=40
)


@given(
    st.lists(st.tuples(VALUES, VALUES), min_size=1, max_size=4),
    st.sampled_from([0, 1, 3, 63]),
)
@settings(deadline=None)
def test_forest_search_returns_exactly_the_values_within_radius(groups, radius):
    def flatten(sets):
        return np.array([v for s in sets for v in s], np.uint64), np.array(
            list(map(len, sets))
        )

    (values, sizes), probes = map(flatten, zip(*groups))
    batches = search_forest(*build_forest(values, sizes), sizes, *probes, radius)
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    candidate_pairs = [
        (p, v)
        for indexed_values, probe_values in groups
        for p in probe_values
        for v in indexed_values
    ]
    assert sorted(actual) == sorted(
        pair for pair in candidate_pairs if within_hamming_distance(*pair, radius)
    )


@pytest.mark.parametrize(
    "options",
    [{"tree_size": 8}, {"tree_size": 8, "broadcast_bytes": 0}, {"key_blocks": 3}],
    ids=str,
)
def test_clusters_are_independent_of_search_partitioning(spark, options):
    rng, nodes = random.Random(2), set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(60):
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 4, 4, 5])):
                value ^= 1 << bit
            nodes.add(value - 2**63)
    components = find_connected_components(
        (a, b) for a in nodes for b in nodes if a != b and within_hamming_distance(a, b)
    )
    result_df = cluster_fingerprints(
        create_local_dataframe(spark, [(n,) for n in nodes], "node long"), 4, **options
    )
    assert_same_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def test_merges_components_across_blocks(spark):
    chain = random.Random(3).sample(range(-100, 100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(480, 499)),
        (700, 701),
    ]
    result_df = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), block_size=20
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for node, component in find_connected_components(edges).items()
        ],
    )


def test_matches_brute_force_on_edge_cases_edits_and_many_duplicates(spark):
    base_words = generate_text(5, 600).split()
    edited_rows = [(100 + i, " ".join(base_words[3 * i :])) for i in range(40)]
    docs = (
        EDGE_CASE_ROWS
        + edited_rows
        + [(1000 + i, "Same four words here") for i in range(60)]
    )
    actual = rows(find_near_duplicates(make_documents_df(spark, docs)))
    assert_same_rows([row[:4] for row in actual], brute_force_near_duplicates(docs))
    assert sum(size for *_, size, is_canonical, _ in actual if is_canonical) == len(
        docs
    )
    assert all(
        doc_id == min_id
        for doc_id, _, min_id, _, is_canonical, _ in actual
        if is_canonical
    )


def test_query_matches_brute_force(spark, small_data, given_docs):
    result_df = near_duplicate_groups(spark, small_data).drop("kept")
    assert_same_rows(result_df, brute_force_near_duplicates(rows(given_docs)))
