"""A size-bounded LRU cache for memoizing an expensive function of byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.texts import to_object_array

_OFFSET_BYTES = 4


class ArrayLRUCache:
    """An LRU cache of input values and their results, limited to ``capacity`` bytes.

    Entries are stored in two Arrow arrays with eight bytes of overhead per entry, compared with
    over a hundred in a dict.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.entries = pa.record_batch(
            [pa.array([], pa.binary())] * 2, ["value", "result"]
        )

    def map(
        self, function: Callable[[bytes], bytes], values: pa.BinaryArray
    ) -> pa.BinaryArray:
        """Map ``function`` over the values, calling it once per distinct uncached value."""
        encoded = values.dictionary_encode()
        distinct = encoded.dictionary
        # This argument order builds the hash table from the current batch, not the whole cache.
        match_indices = pc.index_in(self.entries["value"], distinct)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        computed = pa.array(
            map(function, to_object_array(distinct.take(misses))), pa.binary()
        )
        results = pa.concat_arrays(
            [self.entries["result"].filter(match_indices.is_valid()), computed]
        )
        results = results.take(np.append(hits, misses).argsort())

        recent = pa.record_batch([distinct, results], schema=self.entries.schema)
        recent = _truncate_to_bytes(recent, self.capacity)
        remaining_bytes = self.capacity - _entry_bytes(recent).sum()
        older = _truncate_to_bytes(
            self.entries.filter(match_indices.is_null()), remaining_bytes
        )
        self.entries = pa.concat_batches([recent, older])
        return results.take(encoded.indices)


def _entry_bytes(entries: pa.RecordBatch) -> np.ndarray:
    return sum(
        pc.binary_length(column).to_numpy() + _OFFSET_BYTES
        for column in entries.columns
    )


def _truncate_to_bytes(entries: pa.RecordBatch, max_bytes: int) -> pa.RecordBatch:
    return entries[: _entry_bytes(entries).cumsum().searchsorted(max_bytes, "right")]
