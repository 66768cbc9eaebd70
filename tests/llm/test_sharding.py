from collections import Counter
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from meterlake.llm.queries import shard_manifest
from meterlake.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, rows


def test_assigns_slots_round_robin_in_preference_order():
    size, shards, expected = 101, [2, 5, 11], {}
    for i in range(size):
        shard_key = b"%d" % shards[i % 3]
        offset, stride = (
            xxh64_intdigest(shard_key, 1),
            xxh64_intdigest(shard_key, 2) % (size - 1) + 1,
        )
        preferred_slots = ((offset + k * stride) % size for k in range(size))
        expected[next(slot for slot in preferred_slots if slot not in expected)] = (
            shards[i % 3]
        )
    assert build_lookup_table(reversed(shards), size) == [
        expected[slot] for slot in range(size)
    ]


def test_shards_are_balanced_and_removal_remaps_few_other_slots():
    before = build_lookup_table(range(20), 65_537)
    after = build_lookup_table({*range(20)} - {7}, 65_537)
    assert set(Counter(before).values()) == {3276, 3277}
    assert sum(7 != old != new for old, new in zip(before, after)) < 0.01 * len(before)


@pytest.mark.parametrize("shards, size", [(0, 7), (3, 9), (8, 7), (3, 2**31 - 1)])
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), size)


@pytest.mark.parametrize("given", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_writes_each_row_exactly_once(spark, tmp_path, given):
    sharded_df = assign_shards(make_documents_df(spark, given), [3, 9], 101)
    assert_same_rows(write_shards(sharded_df, str(tmp_path / "shards")), sharded_df)
    assert_same_rows(sharded_df.drop("slot", "shard"), given)


def test_query_assigns_shards_by_doc_id_hash(spark, small_data, given_docs):
    table = build_lookup_table(range(64), 65_537)
    expected = []
    for doc_id, text, *_ in rows(given_docs):
        slot = xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        content = text.encode()
        slot = (slot - (slot >> 63 << 64)) % len(table)
        expected.append(
            (doc_id, table[slot], slot, len(content), sha256(content).hexdigest())
        )
    assert_same_rows(shard_manifest(spark, small_data), expected)
