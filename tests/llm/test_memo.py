import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.memo import ArrayLRUCache

VALUES = st.sampled_from([b"", b"a", b"b", b"ab", b"\0", b"long" * 30]) | st.binary(
    max_size=4
)


@given(calls=st.lists(st.lists(VALUES), max_size=6), capacity=st.integers(0, 600))
@settings(deadline=None)
def test_cache_returns_correct_results_and_stays_within_capacity(calls, capacity):
    cache = ArrayLRUCache(capacity)
    for values in calls:
        results = cache.map(lambda value: value * 2, pa.array(values, pa.binary()))
        assert results.to_pylist() == [value * 2 for value in values]
        assert cache.entries.nbytes <= capacity


def test_recomputes_value_only_after_lru_eviction():
    computed = []

    def upper(value: bytes) -> bytes:
        computed.append(value)
        return value.upper()

    two_entry_cache = ArrayLRUCache(20)
    for values in ([b"a", b"b", b"a"], [b"b"], [b"c"], [b"b", b"c"], [b"a"]):
        two_entry_cache.map(upper, pa.array(values))
    assert computed == [b"a", b"b", b"c", b"a"]
