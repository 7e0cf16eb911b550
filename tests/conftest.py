import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from goalmouth.feed import Feed
from goalmouth.plans.load import rebuild
from goalmouth.session import build_session
from goalmouth.star.store import StarStore
from tests.awkward import generate_edge_case_tables
from tests.feeds import write_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "3000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: three seasons, about ten thousand matches."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small edge-case feed with nulls, duplicates, ties, malformed JSON and hot keys."""
    return write_feed(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def awkward_store(spark: SparkSession, awkward_dir: str) -> StarStore:
    """The five star schema tables built from the edge-case feed. Tests must not modify them."""
    return rebuild(StarStore(spark), Feed(spark, awkward_dir))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a feed whose tables are all empty."""
    return write_feed(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def make_feed(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Feed]:
    """Factory that writes the given rows as a feed; unspecified tables are empty."""
    return lambda **tables: Feed(
        spark, write_feed(tmp_path_factory.mktemp("feed"), **tables)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> StarStore:
    return StarStore(spark, str(tmp_path / "star"))
