"""Predefined queries that run the text operators on a data folder, returning one row per document.

The folder contains ``documents.parquet`` (doc_id, text, lang, source) and, for the quality
classifier, ``labels.parquet`` (doc_id, quality). Constants ending in ``_SQL`` are the equivalent
DuckDB queries.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.bpe import BytePairTokenizer
from meterlake.llm.compression_quality import CompressionClassifier
from meterlake.llm.exact_dedup import find_exact_duplicates
from meterlake.llm.kneser_ney import KneserNeyModel
from meterlake.llm.language_id import LanguageModel
from meterlake.llm.mixing import MixPlan, SourceMixer
from meterlake.llm.repetition import measure_repetition
from meterlake.llm.sharding import assign_shards, write_shards
from meterlake.llm.simhash import find_near_duplicates
from meterlake.llm.texts import text_or_empty
from meterlake.sources.dataset import read_table
from meterlake.sources.scratch import create_scratch_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, linking pairs within Hamming distance 4."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=4, max_distance=4).drop("text_hash")


def repetition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return measure_repetition(docs).drop("text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, keep="largest").drop("text_hash")


EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (PARTITION BY body ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(body) AS text_sha256
FROM normalized WINDOW same AS (PARTITION BY body)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split."""
    docs = _documents_with_fold(spark, data_dir, folds=10, held_out=0)
    model = KneserNeyModel.train(docs.filter("NOT held_out"), order=3)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _documents_with_fold(spark, data_dir, folds=3, held_out=1)
    model = LanguageModel.train(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = _documents_with_fold(spark, data_dir, folds=4, held_out=2)
    labels = read_table(spark, data_dir, "labels")
    scored = CompressionClassifier.train(docs.filter("NOT held_out"), labels).score(
        docs, 0.7
    )
    return scored.select("doc_id", "held_out", "score", "predicted", "gap")


def source_mix_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    return mixer.ledger(standard_mix(mixer))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = standard_tokenizer().encode(docs, decode_again=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 scratch shards and return a manifest of their contents."""
    sharded_docs = assign_shards(read_table(spark, data_dir, "documents"), shards=64)
    return write_shards(
        sharded_docs, create_scratch_folder(spark, "shards").path
    ).select(
        "doc_id",
        "shard",
        "slot",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def standard_mix(mixer: SourceMixer) -> MixPlan:
    """Plan a mix with weights cycling 3, 1, 2, a 150% word budget and up to two copies per row."""
    [plan] = mixer.plan(weights=(3, 1, 2), budgets=[1.5], max_repeats=2)
    return plan


def standard_tokenizer(folder: str | None = None) -> BytePairTokenizer:
    """Load the byte-level BPE tokenizer (50,257 ids) from ``folder``, or ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return BytePairTokenizer.from_file(Path(folder, "byte_bpe_50k.json"))


def _documents_with_fold(
    spark: SparkSession, data_dir: str, folds: int, held_out: int
) -> DataFrame:
    """Read the documents and add a ``held_out`` flag from the id's CRC32; false for null ids."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return docs.withColumn("held_out", fold.eqNullSafe(held_out))
