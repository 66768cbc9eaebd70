"""Count a corpus's n-grams for Kneser-Ney smoothing, without pruning.

The vocabulary is built first to assign token ids. Each n-gram order then takes one shuffle, from
highest to lowest. A task aggregates and writes one shard of that order, then emits counts for the
next lower order: a continuation count for each suffix and follower counts for each context.

N-grams are hash-partitioned on all their words and pre-aggregated before every shuffle, so frequent
words or passages don't cause skew. They are shuffled in sorted, compressed blocks, at about five
bytes per n-gram.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterlake.llm.arrays import (
    downcast,
    group_indices_by_value,
    concat_ranges,
    lexsort_columns,
)
from meterlake.llm.hash_arrays import HashTable, splitmix64
from meterlake.llm.texts import (
    TokenizedTexts,
    to_object_array,
    iter_chunks,
    split_words,
    text_or_empty,
)
from meterlake.session import overridden
from meterlake.sources.scratch import temporary

# A record holds the n-gram's adjusted count. Below the highest order it also holds context
# statistics: the sum of its followers' counts, and how many have a count of 1, 2, and 3 or more.
CONTEXT_FIELDS = 4
UNKNOWN, BEGIN, FIRST_ID = 0, 1, 2
_END = b" "  # A space cannot collide with any word
_CHUNK_BYTES = 6 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BLOCK_DDL = "shard long, block binary, tally array<long>"
_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int64(), "block": pa.binary(), "tally": pa.list_(pa.int64())}
)


def count_vocabulary(
    docs: DataFrame, folder: str, shard_size: int
) -> tuple[HashTable, int, int]:
    """Write each token's count and id. Return the table, total token count and vocabulary size.

    Frequent tokens get small ids so that n-gram blocks compress well.
    """
    partial_counts = _select_texts(docs).mapInArrow(
        _count_tokens, "key long, count long"
    )
    totals = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    with (
        overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF),
        temporary(totals, "vocabulary") as counts,
    ):
        num_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
        # A word takes several times as many bytes to shuffle and store as an n-gram.
        table = HashTable(
            folder, max(1, math.ceil(4 * vocab_size / shard_size)), fields=2
        )

        def write_vocab_shard(rows: pa.Table) -> pa.Table:
            shard = rows["shard"][0].as_py()
            ranked = rows.drop_null().sort_by(
                [("count", "descending"), ("key", "ascending")]
            )
            ids = FIRST_ID + shard + table.shards * np.arange(len(ranked))
            records = np.stack([ranked["count"].to_numpy(), ids])
            table.write_shard(
                shard, ranked["key"].to_numpy().view(np.uint64), records, 8
            )
            return rows.select(["shard"])[:1]

        sharded_counts = counts.withColumn("shard", F.pmod("key", F.lit(table.shards)))
        _group_by_shard(sharded_counts, table).applyInArrow(
            write_vocab_shard, "shard long"
        ).count()
    return table, num_tokens or 0, vocab_size


def count_ngrams(
    docs: DataFrame, vocabulary: HashTable, tables: Sequence[HashTable]
) -> tuple[np.ndarray, np.ndarray]:
    """Write n-gram counts to ``tables``, which has one table per order, lowest first.

    Returns each order's counts of counts for 1 to 4, and the record for the empty context.
    """
    blocks = _select_texts(docs).mapInArrow(
        partial(_count_highest_order, vocabulary, tables), _BLOCK_DDL
    )
    for order in range(len(tables), 0, -1):
        grouped = _group_by_shard(blocks, tables[order - 1])
        blocks = grouped.applyInArrow(_make_shard_aggregator(tables, order), _BLOCK_DDL)
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sums = blocks.select(F.posexplode("tally")).groupBy("pos").sum("col").collect()
    stats = np.array([total for _, total in sorted(sums)]).reshape(-1, 4)
    return stats[1:], stats[0]


def token_keys(words: TokenizedTexts) -> np.ndarray:
    """Return the vocabulary key of each distinct word, followed by the end-of-text key."""
    return np.fromiter(
        map(xxh3_64_intdigest, [*to_object_array(words.distinct), _END]), np.uint64
    )


def token_codes(words: TokenizedTexts) -> np.ndarray:
    """Return each text's words and end-of-text marker as indices into ``token_keys``."""
    return np.insert(words.codes, words.counts.cumsum(), len(words.distinct))


def padded_tokens(
    words: TokenizedTexts, code_to_id: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids with ``order - 1`` begin markers before each text, and non-padding positions."""
    lengths = words.counts + 1
    positions = concat_ranges(np.cumsum(lengths + order - 1) - lengths, lengths)
    ids = np.full(positions[-1] + 1, BEGIN)
    ids[positions] = code_to_id[token_codes(words)]
    return ids, positions


def extend_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash key by one token. The empty n-gram has key 0."""
    return splitmix64(keys + ids.astype(np.uint64) + 1)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for ids in ngrams:
        keys = extend_keys(keys, ids)
    return keys


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(text_or_empty().cast("binary").alias("text"))


def _iter_word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            yield split_words(texts, lower=True)


def _group_by_shard(df: DataFrame, table: HashTable):
    """Group by shard, adding a placeholder row to each so that empty shards are also written."""
    placeholders = df.sparkSession.range(0, table.shards, 1, 1).toDF("shard")
    padded_df = df.unionByName(placeholders, allowMissingColumns=True)
    keyed_df = padded_df.withColumn("task", F.col("shard").cast("int"))
    return keyed_df.repartitionById(table.shards, "task").groupBy("task")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _iter_word_chunks(batches):
        keys = token_keys(words).view(np.int64)
        counts = np.bincount(token_codes(words))
        yield pa.record_batch({"key": keys[counts > 0], "count": counts[counts > 0]})


def _count_highest_order(
    vocabulary: HashTable,
    tables: Sequence[HashTable],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    order = len(tables)
    for words in _iter_word_chunks(batches):
        ids, positions = padded_tokens(
            words, vocabulary.records(token_keys(words))[1], order
        )
        ngrams = downcast(ids)[positions - np.arange(order)[::-1, None]]
        yield _partition_by_shard(
            tables[-1], *_sum_by_ngram(ngrams, np.ones((1, len(positions)), np.uint8))
        )


def _make_shard_aggregator(tables: Sequence[HashTable], order: int):
    table = tables[order - 1]

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        unpacked = _unpack(rows["block"].drop_null().to_pylist(), order + table.fields)
        ngrams, records = _sum_by_ngram(unpacked[:order], unpacked[order:])
        counts = records[0].copy()
        # A text has one real begin marker. An n-gram with two is padding and only propagates its
        # count to the next lower order.
        is_padding = (ngrams[1:2] == BEGIN).any(axis=0)
        records[0, is_padding] = 0
        table.write_shard(shard, _hash_ngrams(ngrams), records, 4)

        adjusted = records[0]
        follower_stats = np.stack(
            [
                np.zeros_like(adjusted),
                adjusted,
                adjusted == 1,
                adjusted == 2,
                adjusted >= 3,
            ]
        )
        stats = np.zeros((len(tables) + 1, 4), np.int64)
        stats[order] = [np.count_nonzero(adjusted == count) for count in (1, 2, 3, 4)]
        output_batches = []
        if order == 1:
            stats[0] = follower_stats[1:].sum(axis=1)
        else:
            lower_table = tables[order - 2]
            continuations = np.where(is_padding, counts, counts > 0)[None]
            output_batches.append(
                _partition_by_shard(
                    lower_table, *_sum_by_ngram(ngrams[1:], continuations)
                )
            )
            output_batches.append(
                _partition_by_shard(
                    lower_table, *_sum_by_ngram(ngrams[:-1], follower_stats)
                )
            )
        stats = np.sum([stats.ravel(), *rows["tally"].drop_null().to_pylist()], axis=0)
        output_batches.append(
            pa.record_batch([[shard], [None], [stats]], schema=_BLOCK_SCHEMA)
        )
        return pa.Table.from_batches(output_batches)

    return aggregate_shard


def _sum_by_ngram(
    ngrams: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams (one per column) and their summed records."""
    sort_order, is_group_start = lexsort_columns(ngrams)
    group_ends = np.flatnonzero(np.roll(is_group_start, -1))
    running_totals = (
        field[sort_order].cumsum(dtype=np.int64)[group_ends] for field in records
    )
    sums = np.stack([downcast(np.diff(totals, prepend=0)) for totals in running_totals])
    return ngrams.take(sort_order[group_ends], axis=1), sums


def _partition_by_shard(
    table: HashTable, ngrams: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Pack the n-grams into one block per destination shard, zero-filling missing fields."""
    padding = np.zeros((table.fields - len(records), ngrams.shape[1]), np.uint8)
    matrix = np.vstack([ngrams, records, padding])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = {
        shard: _pack(matrix.take(indices, axis=1), compressor)
        for shard, indices in group_indices_by_value(
            table.shard_of(_hash_ngrams(ngrams))
        )
    }
    columns = [list(blocks), list(blocks.values()), [None] * len(blocks)]
    return pa.record_batch(columns, schema=_BLOCK_SCHEMA)


def _pack(matrix: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode the sorted first row, then compress each byte plane of each row separately."""
    matrix[0, 1:] = np.diff(matrix[0])
    planes = matrix.view(np.uint8).reshape(*matrix.shape, -1).transpose(2, 0, 1).copy()
    stream = compressor.compressobj(matrix.nbytes)
    parts = [bytes([matrix.itemsize])]
    for plane in planes.reshape(-1, matrix.shape[1]):
        parts += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return b"".join([*parts, stream.flush()])


def _unpack(blocks: list[bytes], num_rows: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((num_rows, 0), np.uint8)]
    for block in blocks:
        planes = np.frombuffer(decompressor.decompress(block[1:]), np.uint8).reshape(
            block[0], -1
        )
        matrix = np.stack(planes, axis=1).view(f"u{block[0]}").reshape(num_rows, -1)
        matrix[0] = matrix[0].cumsum()
        parts.append(matrix)
    return np.hstack(parts)
