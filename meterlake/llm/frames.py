"""DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 10 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows that tasks can read without a Python worker."""
    schema = arrow_schema(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(pa.table(list(map(list, columns)), schema=schema))


def temp_column_name() -> str:
    """Return a unique column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def broadcast_if_small(
    df: DataFrame, size: int, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` in bytes is at most ``limit``."""
    return F.broadcast(df) if size <= limit else df


def salt_column(spark: SparkSession, source_col: str) -> Column:
    """Return a salt that spreads a key's rows over as many values as there are shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.hash(source_col), F.lit(n_partitions))


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group on ``key`` and salt, so that a skewed key spans multiple tasks.

    ``df`` must have a ``salt`` column, and each group must list its rows' salts in ``salts``. A
    group is replicated only for those salts.
    """
    salted_groups = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return df.join(salted_groups, [key, "salt"], how)


def sample_per_label(df: DataFrame, counts: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows per ``label``, adding a ``rank`` by the hash in ``ticket``.

    ``counts`` holds each label's row count in ``rows`` and must be small enough to broadcast. It is
    used to downsample each label to about twice the sample size during the scan. Rows are
    deduplicated on ``label`` and ``ticket``.
    """
    uniform = F.shiftrightunsigned("ticket", 11) / 2.0**53
    candidates = df.join(F.broadcast(counts), "label").where(
        uniform * F.col("rows") < 2 * max_rows
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("ticket"))
    deduplicated = candidates.drop("rows").dropDuplicates(["label", "ticket"])
    return deduplicated.withColumn("rank", rank).where(F.col("rank") <= max_rows)


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, joined on ``doc_id`` and ``text_hash``.

    Rows that share both keys are indistinguishable, so one is retained if any of them was kept.
    """
    keep_flags = decisions.groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    drop_keys = materialize(keep_flags.where("NOT all_stay"), "losers")
    n_drop_keys, n_partly_kept = drop_keys.agg(
        F.count("*"), F.count_if("one_stays")
    ).first()

    def join_on_keys(keys: DataFrame, n_keys: int, how: str) -> DataFrame:
        same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
        same_text = F.xxhash64(docs["text"]) == keys["text_hash"]
        return docs.join(
            broadcast_if_small(keys, 64 * n_keys), same_id & same_text, how
        )

    retained_docs = join_on_keys(drop_keys, n_drop_keys, "left_anti")
    if not n_partly_kept:
        return retained_docs
    duplicates = join_on_keys(drop_keys.where("one_stays"), n_partly_kept, "left_semi")
    return retained_docs.union(duplicates.dropDuplicates(["doc_id", "text"]))
