import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import create_df, write_parquet


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


@pytest.fixture
def no_docs(spark, tmp_path):
    return spark.read.parquet(
        write_parquet(tmp_path / "empty" / "documents.parquet", [], DOCUMENTS_SCHEMA)
    )
