"""Data quality gate. Every check is reported; the first failure aborts the load."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from goalmouth.plans.adhoc_sql import (
    DATABASE,
    NotAQuery,
    published,
    plan_read_only_query,
)
from goalmouth.session import run_concurrently
from goalmouth.star.store import StarStore

logger = logging.getLogger(__name__)

MINIMUM_ROWS = {"matches": 1, "goals": 1, "time": 0, "teams": 0, "players": 0}

_CHECK_REPORT_SCHEMA = pa.schema(
    {
        "check_no": pa.int64(),
        "observed": pa.int64(),
        "minimum": pa.int64(),
        "passed": pa.bool_(),
        "first_failure": pa.bool_(),
    }
)


class QualityError(RuntimeError):
    """Raised when the stored tables fail a data quality check."""


@dataclass(frozen=True)
class SqlCheck:
    """A query whose first value must be an integer of at least ``expected_result``."""

    check_no: int
    check_sql: str | None
    db: str | None = DATABASE
    expected_result: int | None = 1


def check_row_counts(store: StarStore) -> DataFrame:
    """Compare each stored table's ``observed`` row count with its ``minimum``."""
    counts = [
        store.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("observed"),
            F.lit(minimum).cast("long").alias("minimum"),
        )
        for table, minimum in MINIMUM_ROWS.items()
    ]
    return reduce(DataFrame.unionByName, counts).withColumn(
        "passed", F.expr("observed >= minimum")
    )


def load_configured_checks(quality_checks: DataFrame) -> list[SqlCheck]:
    """Collect checks from a manually maintained config table, which doesn't grow with the data."""
    return [SqlCheck(**row.asDict()) for row in quality_checks.collect()]


def evaluate_sql_checks(store: StarStore, checks: list[SqlCheck]) -> DataFrame:
    """Run the checks concurrently. A check that can't run or returns no integer is marked failed."""
    spark = store.spark
    checks = sorted(checks, key=lambda check: check.check_no)
    with published(store) as session:
        observations = run_concurrently(
            session, [partial(_run_check_query, session, c) for c in checks]
        )
    rows, all_passed = [], True
    for check, observed in zip(checks, observations, strict=True):
        minimum = check.expected_result
        passed = observed is not None and minimum is not None and observed >= minimum
        values = (check.check_no, observed, minimum, passed, all_passed and not passed)
        rows.append(dict(zip(_CHECK_REPORT_SCHEMA.names, values, strict=True)))
        all_passed = all_passed and passed
    return spark.createDataFrame(pa.Table.from_pylist(rows, _CHECK_REPORT_SCHEMA))


def enforce_checks(report: DataFrame) -> None:
    """Raise ``QualityError`` for the first failed check. The first column must identify the check."""
    check_id_col = report.columns[0]
    failure = (
        report.filter("NOT passed")
        .orderBy(check_id_col)
        .drop("passed", "first_failure")
        .first()
    )
    if failure is not None:
        details = ", ".join(
            f"{column} {value}" for column, value in failure.asDict().items()
        )
        raise QualityError(f"quality check failed: {details}")


def enforce_unique_goal_ids(store: StarStore) -> None:
    """Raise on a duplicate ``goal_id``. Only hashed keys can collide, so only those are checked."""
    hashed_goals = store.read("goals").filter("goal_id < 0")
    if duplicate := hashed_goals.groupBy("goal_id").count().filter("count > 1").first():
        raise QualityError(
            f"{duplicate['count']} goals share the goal_id {duplicate.goal_id}"
        )


def _run_check_query(spark: SparkSession, check: SqlCheck) -> int | None:
    if check.db != DATABASE or check.check_sql is None:
        return None
    try:
        result = plan_read_only_query(spark, check.check_sql)
        if not result.columns or not _is_integer(result.schema[0].dataType):
            return None
        row = result.first()
    except (NotAQuery, PySparkException, Py4JJavaError) as error:
        logger.warning(
            "check %s cannot run: %s", check.check_no, str(error).partition("\n")[0]
        )
        return None
    if row is None or row[0] is None or not -(2**63) <= row[0] < 2**63:
        return None
    return int(row[0])


def _is_integer(data_type: DataType) -> bool:
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    return is_integral_decimal or isinstance(data_type, IntegralType)
