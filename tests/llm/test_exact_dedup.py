import duckdb
import pytest
from pyspark.sql import functions as F

from meterlake.llm import exact_dedup
from meterlake.llm.exact_dedup import DigestCollision, find_exact_duplicates
from meterlake.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows


def run_reference_sql(docs) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return connection.execute(EXACT_DUPLICATE_GROUPS_SQL).fetchall()


def test_query_matches_reference_sql(spark, small_data, given_docs):
    assert_same_rows(
        exact_duplicate_groups(spark, small_data), run_reference_sql(given_docs)
    )


@pytest.mark.parametrize("partitions, fan_in, run_length", [(11, 2, 4), (9, 8, 1024)])
def test_groups_are_independent_of_merge_tree_shape(
    spark, partitions, fan_in, run_length
):
    skewed_rows = [
        (i, "Hot" if i % 3 == 0 else f"text {i % 50}") for i in range(100, 400)
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + skewed_rows, partitions)
    result_df = find_exact_duplicates(docs, "largest", fan_in, run_length)
    assert_same_rows(result_df.drop("text_hash"), run_reference_sql(docs))


def test_keeps_smallest_id_by_default_with_nulls_last(spark):
    docs = make_documents_df(
        spark, [(None, "a"), (7, "A"), (-3, "a"), (None, "b"), (None, "B")]
    )
    result_df = find_exact_duplicates(docs).select("doc_id", "keep_id", "kept")
    group_with_ids = [(None, -3, False), (7, -3, False), (-3, -3, True)]
    assert_same_rows(
        result_df, [*group_with_ids, (None, None, True), (None, None, False)]
    )


def test_distinguishes_texts_with_same_digest_at_every_merge_level(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.lit("00"))
    docs = make_documents_df(spark, [(i, f"text {i % 3}") for i in range(12)], 4)
    deduplicated_df = (
        find_exact_duplicates(docs, fan_in=2)
        .filter("kept")
        .select("doc_id", "group_size")
    )
    assert_same_rows(deduplicated_df, [(0, 4), (1, 4), (2, 4)])


def test_text_comparison_raises_on_full_key_collision(spark, monkeypatch):
    key = exact_dedup._text_key(F.lit("the same for all"))
    monkeypatch.setattr(exact_dedup, "_text_key", lambda text: key)
    with pytest.raises(DigestCollision):
        find_exact_duplicates(make_documents_df(spark, [(1, "this"), (2, "that")]))
