"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's full output from Parquet. All stages except the last preserve
the input columns, regardless of their names. Every stage accepts nulls in any column, duplicate
rows and empty input; see each stage's docstring for how they are handled.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.exact_dedup import drop_exact_duplicates
from meterlake.llm.mixing import SourceMixer
from meterlake.llm.queries import standard_mix, standard_tokenizer
from meterlake.llm.repetition import drop_repetitive
from meterlake.llm.simhash import drop_near_duplicates
from meterlake.llm.texts import text_or_empty
from meterlake.session import get_session
from meterlake.sources.dataset import read_table
from meterlake.sources.scratch import create_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including those with null or empty text."""
    return drop_repetitive(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return standard_mix(SourceMixer(docs)).select(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    ``round_trips`` is true if decoding the ids reproduces the text. Input columns with these names
    are overwritten, and any ``decoded_text`` column is dropped.
    """
    encoded_df = standard_tokenizer().encode(docs, decode_again=True)
    checked_df = encoded_df.withColumn(
        "round_trips", F.col("decoded_text") == text_or_empty()
    )
    return checked_df.drop("text", "decoded_text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized result.

    Each stage writes to the shared scratch directory. Its output is deleted once the next stage's
    output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for name, stage in STAGES:
        scratch_dir = create_scratch_folder(spark, name)
        with cleanup_stack:
            docs = scratch_dir.store(stage(spark, docs, sf_dir))
        cleanup_stack.callback(scratch_dir.discard)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
