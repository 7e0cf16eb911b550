import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge-case documents in several partitions, plus columns that collide with operator columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sample_dir}/documents.parquet")
