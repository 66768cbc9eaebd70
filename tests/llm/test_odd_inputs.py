"""Contract tests for operators and pipeline stages on empty tables and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from meterlake.llm.compression_quality import CompressionClassifier
from meterlake.llm.exact_dedup import find_exact_duplicates
from meterlake.llm.kneser_ney import KneserNeyModel
from meterlake.llm.language_id import LanguageModel
from meterlake.llm.mixing import SourceMixer
from meterlake.llm.queries import standard_mix, standard_tokenizer
from meterlake.llm.repetition import measure_repetition
from meterlake.llm.sharding import assign_shards
from meterlake.llm.simhash import find_near_duplicates
from meterlake.session import overridden
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, rows

CONFLICTING_COLUMNS = (
    "kept Score n_words n_tokens token_ids lang_pred gap predicted slot shard size target copies "
    "label ticket rank rows count key salt salts node root row leaf group text_hash quota quality "
    "one_stays name passes threshold a.b"
).split()


def classify(docs):
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return CompressionClassifier.train(docs, labels_df).score(docs)


def mix(docs):
    mixer = SourceMixer(docs)
    return mixer.ledger(standard_mix(mixer))


OPERATORS = {
    "near_duplicates": find_near_duplicates,
    "repetition": measure_repetition,
    "exact_duplicates": find_exact_duplicates,
    "perplexity": lambda docs: KneserNeyModel.train(docs).score(docs),
    "language": lambda docs: LanguageModel.train(docs).predict(docs),
    "quality": classify,
    "mix": mix,
    "tokens": lambda docs: standard_tokenizer().encode(docs),
    "shards": lambda docs: assign_shards(docs, 3, 101),
}


def add_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operators_handle_empty_input_edge_cases_and_conflicting_columns(
    spark, odd_docs, operator
):
    empty_df = operator(make_documents_df(spark, []))
    assert rows(empty_df) == []
    result_df = operator(add_conflicting_columns(odd_docs)).select(empty_df.columns)
    assert result_df.dtypes == empty_df.dtypes
    assert_same_rows(
        [row[:1] for row in rows(result_df)], [row[:1] for row in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [8, 8, 9, 9, None, None, -(2**63), 2**63 - 1, 11]),
        ("exact_dedup", [2, 3, 5, 6, 7, 8, 9, 9, None, 2**63 - 1, 10, 11]),
        ("simhash_near_dedup", [1, 4, 6, 7, 8, 9, 9, None, -(2**63), 10, 11]),
        ("mix_sources", None),
    ],
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_docs, name, ids
):
    docs = add_conflicting_columns(odd_docs)
    result_df = dict(STAGES)[name](spark, docs, "")
    result_rows = rows(result_df)
    assert result_df.dtypes == docs.dtypes
    assert set(result_rows) <= set(rows(docs))
    ids = ids or [row[0] for row in rows(mix(odd_docs)) for _ in range(row[-1])]
    assert_same_rows([row[:1] for row in result_rows], [(doc_id,) for doc_id in ids])


@pytest.mark.parametrize("name", ["exact_dedup", "simhash_near_dedup"])
def test_dedup_returns_same_rows_with_broadcast_joins_disabled(
    spark, odd_docs, monkeypatch, name
):
    stage = dict(STAGES)[name]
    expected = rows(stage(spark, odd_docs, ""))
    monkeypatch.setattr(F, "broadcast", lambda df: df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(stage(spark, odd_docs, ""), expected)
