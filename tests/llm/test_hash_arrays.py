import os

import numpy as np

from meterlake.llm.hash_arrays import HashTable, splitmix64


def test_lookup_across_many_shards_does_not_leak_file_descriptors(tmp_path):
    table = HashTable(f"file:{tmp_path}", shards=1500, fields=1)
    keys = splitmix64(np.arange(6000, dtype=np.uint64))
    records = np.arange(1, 6001)[None]
    for shard in range(table.shards):
        shard_mask = table.shard_of(keys) == shard
        table.write_shard(shard, keys[shard_mask], records[:, shard_mask], 4)
    open_fds_before = len(os.listdir("/dev/fd"))
    assert np.array_equal(table.records(keys), records)
    assert len(os.listdir("/dev/fd")) <= open_fds_before
