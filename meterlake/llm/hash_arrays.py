"""Read-only lookup tables from 64-bit hashes to small integer records, memory-mapped by workers.

A table is a folder of shards, each written by one task. A shard stores its keys in sorted order,
using these arrays:

``values``     the distinct records
``tags``       the bits of each key that follow its bucket index
``directory``  the start offset of each bucket of about eight keys, indexed by a key's leading bits
``codes``      the index into ``values`` of each key's record

A lookup touches a few pages regardless of table size, and workers on the same host share them.
With 32-bit tags each key takes about seven bytes, and the false positive rate is at most about two
per billion lookups, at any table size.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from meterlake.llm.arrays import downcast, group_indices_by_value, lexsort_columns

_HEADER_FIELDS = 8
# Linux allows 65,530 memory mappings per process by default. Evicted shards are remapped on use.
_MAPPED_SHARDS = 50_000


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes all bits of unsigned 64-bit values."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31


@dataclass(frozen=True)
class HashTable:
    """A handle to a sharded table: its location, shard count and integer fields per record."""

    folder: str
    shards: int
    fields: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard index, matching Spark's ``pmod`` on the keys as signed longs."""
        return keys.view(np.int64) % self.shards

    def write_shard(
        self, shard: int, keys: np.ndarray, records: np.ndarray, tag_bytes: int
    ) -> None:
        """Write a shard that maps each key to a column of ``records``. Safe under task retries."""
        order, is_first = lexsort_columns(records)
        values = downcast(records[:, order[is_first]])
        codes = np.empty(len(keys), np.min_scalar_type(values.shape[1]))
        codes[order] = is_first.cumsum() - 1
        bits = max(1, (len(keys) // 8).bit_length())
        order, _ = lexsort_columns(np.stack([keys >> 32, keys & 0xFFFFFFFF]))
        buckets, tags = _split_keys(keys[order], bits, tag_bytes)
        bucket_sizes = np.bincount(buckets, minlength=1 << bits)
        directory = np.append(0, bucket_sizes.cumsum()).astype(np.uint32)
        widths = (values.itemsize, tag_bytes, codes.itemsize)
        header = np.array([bits, bucket_sizes.max(), len(keys), *values.shape, *widths])
        arrays = (header, values, tags, directory, codes[order])
        aligned = (array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)
        _write_atomically(f"{self.folder}/{shard}.bin", aligned)

    def records(self, keys: np.ndarray) -> np.ndarray:
        """Look up records, returning one column per key and zeros for missing keys."""
        records = np.zeros((self.fields, len(keys)), np.int64)
        for shard_id, indices in group_indices_by_value(self.shard_of(keys)):
            shard = _open_shard(f"{self.folder}/{shard_id}.bin")
            if len(shard.tags):
                found, slots = shard.find(keys[indices])
                records[:, indices[found]] = shard.values.take(
                    shard.codes[slots[found]], axis=1
                )
        return records


class _Shard:
    def __init__(self, buffer: pa.Buffer):
        offset = 0

        def read_array(dtype: str, length: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(buffer, dtype, length, offset)
            offset += array.nbytes + -array.nbytes % 8
            return array

        header = read_array("i8", _HEADER_FIELDS).tolist()
        self.bits, self.largest_bucket, n_keys, n_fields, n_values, *widths = header
        value_bytes, tag_bytes, code_bytes = widths
        self.values = read_array(f"u{value_bytes}", n_fields * n_values).reshape(
            n_fields, n_values
        )
        self.tags = read_array(f"u{tag_bytes}", n_keys)
        self.directory = read_array("u4", (1 << self.bits) + 1)
        self.codes = read_array(f"u{code_bytes}", n_keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each key's bucket, returning a found mask and the slot of each match."""
        buckets, tags = _split_keys(keys, self.bits, self.tags.itemsize)
        slots = self.directory[buckets].astype(np.int64)
        ends = self.directory[buckets + 1]
        for power in reversed(range((self.largest_bucket - 1).bit_length())):
            probes = slots + (1 << power)
            can_advance = (probes < ends) & (
                self.tags.take(probes, mode="clip") <= tags
            )
            slots += can_advance.astype(np.int64) << power
        return (slots < ends) & (self.tags.take(slots, mode="clip") == tags), slots


def _split_keys(
    keys: np.ndarray, bits: int, tag_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    tags = (keys << bits) >> (64 - 8 * tag_bytes)
    return (keys >> (64 - bits)).view(np.int64), tags.astype(f"u{tag_bytes}")


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary path and rename it, so that readers never see a partial file."""
    filesystem, path = _resolve(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)


@lru_cache(maxsize=_MAPPED_SHARDS)
def _open_shard(uri: str) -> _Shard:
    """Memory-map a shard, first downloading it to the SparkFiles directory if it is remote."""
    filesystem, path = _resolve(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = SparkFiles.get(f"{uuid.uuid5(uuid.NAMESPACE_URL, uri)}.bin")
        if not fs.LocalFileSystem().get_file_info(local_path).is_file:
            with filesystem.open_input_stream(path) as stream:
                _write_atomically(
                    f"file:{local_path}", iter(partial(stream.read, 1 << 22), b"")
                )
        path = local_path
    # The buffer keeps the mapping alive after the file closes, avoiding the open file limit.
    with pa.memory_map(path) as file:
        return _Shard(file.read_buffer())
