"""Assign documents to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts differ by
at most one, and adding or removing a shard reassigns few slots among the other shards.
Assigning a document takes one hash and one lookup in the broadcast table.
"""

import math
from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm.frames import create_local_dataframe

# Limits the broadcast table to about 50 MB, enough for 20,000 shards at 100 slots each.
MAX_SLOTS = 1 << 21


def build_lookup_table(shards: Iterable[int], size: int) -> list[int]:
    """Build the slot-to-shard lookup table. The order of ``shards`` does not affect the result."""
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= size <= MAX_SLOTS:
        raise ValueError(
            f"a table needs a shard, a slot for each, and at most {MAX_SLOTS} slots"
        )
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            "the size must be prime, so that every stride visits every slot"
        )
    offsets = {shard: xxh64_intdigest(b"%d" % shard, 1) % size for shard in shards}
    strides = {
        shard: xxh64_intdigest(b"%d" % shard, 2) % (size - 1) + 1 for shard in shards
    }
    table = [None] * size
    for shard in islice(cycle(shards), size):
        slot, stride = offsets[shard], strides[shard]
        while table[slot] is not None:
            slot = (slot + stride) % size
        table[slot], offsets[shard] = shard, slot
    return table


def assign_shards(
    docs: DataFrame, shards: int | Iterable[int], table_size: int = 65_537
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    ``shards`` is a shard count or an iterable of shard ids. Keep ``table_size`` fixed for the life
    of a dataset, and at least 100 times the shard count. The shard key is ``doc_id``, so duplicate
    ids share a shard and editing a text does not change its shard. Rows with a null id fall back
    to ``text``, which may also be null. Empty input produces empty output, and existing columns
    with these names are replaced.
    """
    table = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    lookup_df = create_local_dataframe(
        docs.sparkSession, list(enumerate(table)), "slot long, shard long"
    )
    key_hash = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    docs_with_slot = docs.drop("slot", "shard").withColumn(
        "slot", F.pmod(key_hash, F.lit(table_size))
    )
    return docs_with_slot.join(
        F.broadcast(lookup_df), docs_with_slot["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new path, and return the data read back from it.

    A shard too large for one task, e.g. from a heavily duplicated id, is split into multiple files.
    """
    writer = sharded_docs.hint("rebalance", "shard").write.partitionBy("shard")
    writer.parquet(path, compression="zstd")
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
