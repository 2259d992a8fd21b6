"""Edge-case and empty corpus fixtures."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, []))
