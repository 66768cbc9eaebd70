"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL functions.

Each input partition is a leaf of the tree and sorts its text digests into runs. In every round,
the partitions of a binomial subtree send their runs to its root, which merges them and keeps one
entry per text. A single tree would end with all digests in one task, so digests are
hash-partitioned into buckets (``lane``) of bounded size, each with its own tree.

Regardless of skew, a text appears at most once per run and at most ``fan_in`` times per merge.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import (
    broadcast_if_small,
    apply_dedup_decisions,
    salt_column,
    salted_join,
)
from meterlake.llm.texts import ascii_lower, text_or_empty
from meterlake.sources.scratch import materialize, temporary

# Merge the sorted runs by re-sorting. Equal keys become adjacent, with the preferred row first.
_MERGED = "sort_array(flatten(collect_list(run)))"
_KEY_STARTS = """
    filter(sequence(0, size(run)), i -> NOT (get(run, i).key <=> get(run, i - 1).key))
"""
_ONE_ENTRY_PER_KEY = """
    transform(sequence(1, size(starts) - 1), k -> aggregate(
        slice(run, starts[k - 1] + 2, starts[k] - starts[k - 1] - 1),
        run[starts[k - 1]],
        (kept, other) -> named_struct(
            'key', kept.key, 'best', kept.best, 'copies', kept.copies + other.copies,
            'salts', array_union(kept.salts, other.salts))))
"""


class DigestCollision(RuntimeError):
    """Raised when different texts have the same digest, checksum and length."""


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fan_in: int = 8,
    run_length: int = 1024,
    compare_texts: bool = True,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark one row per group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the kept row), ``group_size``,
    ``kept``, ``text_sha256`` (of the lowercased text) and ``text_hash`` (of the original text).

    ``keep`` selects the "smallest" or "largest" id, with null ids ranked last. If rows tie on id,
    exactly one is kept and all count towards ``group_size``. Null and empty texts are treated as
    equal. Other columns are not read. Empty input gives empty output.

    At every level, entries with the same SHA-256 merge only if an independent checksum and the
    length also match. ``compare_texts`` then verifies each group byte for byte, at the cost of a
    second scan. ``fan_in`` (a power of two) and ``run_length`` only affect partitioning.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest"')
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, 2 or more")

    def apply_keep_order(id_col: Column) -> Column:
        # The merge keeps the minimum. Bitwise NOT reverses the order and is its own inverse.
        return id_col if keep == "smallest" else F.bitwise_not(id_col)

    precedence = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        apply_keep_order(F.col("doc_id")).alias("id"),
        "text_hash",
        "row",
    )
    with temporary(_compute_digests(docs), "digests") as digests:
        n_rows, max_leaf = digests.agg(F.count("*"), F.max("leaf")).first()
        runs = _build_leaf_runs(
            digests, precedence, max(1, math.ceil(n_rows / run_length))
        )
        span = 1
        while span <= (max_leaf or 0):
            span *= fan_in
            runs = _merge_subtrees(runs, span)
        duplicate_groups = runs.select(F.inline_outer("run")).filter("copies > 1")
        best = F.coalesce("best", precedence)
        decisions = salted_join(digests, duplicate_groups, "key", "left").select(
            "doc_id",
            apply_keep_order(best["id"]).alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            (best["row"] == F.col("row")).alias("kept"),
            F.lower(F.hex("key.digest")).alias("text_sha256"),
            "text_hash",
            best["row"].alias("group"),
        )
        decisions = materialize(decisions, "exact_duplicates")
    if compare_texts:
        _check_digest_collisions(docs, decisions)
    return decisions.drop("group")


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with the input schema unchanged."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs, **options))


def _text_key(text: Column) -> Column:
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text).alias("checksum"),
        F.octet_length(text).alias("length"),
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        ascii_lower(text_or_empty()).alias("text"),
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("leaf"),
    )
    key_columns = {
        "key": _text_key(F.col("text")),
        "salt": salt_column(docs.sparkSession, "leaf"),
    }
    return normalized.withColumns(key_columns).drop("text")


def _build_leaf_runs(
    digests: DataFrame, precedence: Column, n_buckets: int
) -> DataFrame:
    entries = digests.groupBy("leaf", "salt", "key").agg(
        F.min(precedence).alias("best"), F.count("*").alias("copies")
    )
    entry = F.struct("key", "best", "copies", F.array("salt").alias("salts"))
    bucket = F.pmod(F.xxhash64("key.digest"), F.lit(n_buckets)).alias("lane")
    return entries.groupBy(bucket, F.col("leaf").alias("node")).agg(
        F.sort_array(F.collect_list(entry)).alias("run")
    )


def _merge_subtrees(runs: DataFrame, span: int) -> DataFrame:
    """Merge the runs in each binomial subtree of ``span`` partitions at its root (one round)."""
    root = F.col("node").bitwiseAND(-span).alias("node")
    merged = runs.groupBy("lane", root).agg(F.expr(_MERGED).alias("run"))
    return merged.withColumn("starts", F.expr(_KEY_STARTS)).select(
        "lane", "node", F.expr(_ONE_ENTRY_PER_KEY).alias("run")
    )


def _check_digest_collisions(docs: DataFrame, decisions: DataFrame) -> None:
    duplicates = decisions.filter("group_size > 1").select(
        F.struct("doc_id", "text_hash").alias("name"), "group"
    )
    n_duplicates = duplicates.count()
    if not n_duplicates:
        return
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    texts = docs.select(join_key.alias("name"), "text").join(
        broadcast_if_small(duplicates.distinct(), 64 * n_duplicates), "name"
    )
    distinct_texts = texts.select("group", ascii_lower(text_or_empty())).distinct()
    if not distinct_texts.groupBy("group").count().filter("count > 1").isEmpty():
        raise DigestCollision("texts that differ were about to be taken for copies")
