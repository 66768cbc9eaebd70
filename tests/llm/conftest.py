import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def given_docs(spark, small_data):
    return spark.read.parquet(f"{small_data}/documents.parquet")
