from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import rows


def run_pipeline(spark, tmp_path, docs):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return corpus_pipeline.run(spark, str(tmp_path))


def test_pipeline_applies_every_stage(spark, tmp_path):
    long_text = generate_text(100, 4000)
    clean_rows = [(i, generate_text(i, 100), "en", "ab"[i % 2]) for i in range(40)]
    dirty_rows = [
        (50, "too short", "en", "a"),
        (51, generate_text(51, 30) + " again and again" * 40, "en", "a"),
        (52, generate_text(0, 100).upper(), "en", "a"),
        (53, long_text, "en", "c"),
        (54, long_text + " more", "en", "c"),
    ]
    result_df = run_pipeline(
        spark, tmp_path, make_documents_df(spark, clean_rows + dirty_rows)
    )
    copies = Counter(doc_id for (doc_id,) in rows(result_df.select("doc_id")))
    # The 12,000-word budget is split 3:1:2, with source a capped at twice its 2,000 words.
    assert all(copies[doc_id] == 2 for doc_id in [*range(2, 40, 2), 52])
    assert sum(copies[doc_id] for doc_id in range(1, 40, 2)) == 27
    assert [copies[doc_id] for doc_id in (0, 50, 51, 53, 54)] == [0, 0, 0, 1, 0]
    assert result_df.filter("NOT round_trips OR size(token_ids) != n_tokens").isEmpty()


@pytest.mark.parametrize("given", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_output_columns_are_stable_for_empty_and_edge_case_input(
    spark, tmp_path, given
):
    docs = make_documents_df(spark, given).withColumns(
        {"n_tokens": F.lit("x"), "decoded_text": F.lit(1)}
    )
    result_df = run_pipeline(spark, tmp_path, docs)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    expected = (
        {(doc_id, True) for doc_id in (8, 9, None, 2**63 - 1, 11)} if given else set()
    )
    assert set(rows(result_df.select("doc_id", "round_trips"))) == expected
