"""Test helpers to create and collect DataFrames, compare results with DuckDB and inspect plans."""

import math
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goalmouth.crosscheck import load_crosscheck_statements


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def run_in_duckdb(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_ground_truth(name: str, data_dir: str) -> list[tuple]:
    """Return the ground truth rows used to evaluate an estimate or a model."""
    return collect_sorted_rows(
        run_in_duckdb(load_crosscheck_statements("sql/exact")[name], data_dir)
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows sorted with nulls first, converting timestamps to naive UTC.

    Floating-point columns come last in the sort key because of possible rounding differences.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.schema.names)
    rows = zip(
        *[map(_normalise_value, column.to_pylist()) for column in table.columns],
        strict=True,
    )
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def sort_key(row: tuple) -> list:
        values = (row[i] for i in column_order)
        return [(v is not None, repr(v) if isinstance(v, list) else v) for v in values]

    return sorted(rows, key=sort_key)


def assert_same_result(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_last_execution_id(spark: SparkSession) -> int:
    """Return the ID of the application's latest SQL execution, or -1 if there is none."""
    executions = _list_executions(spark)
    return -1 if executions.isEmpty() else executions.last().executionId()


def get_plans_since(spark: SparkSession, execution_id: int) -> list[str]:
    """Read the final physical plan of each execution after ``execution_id`` from the status store."""
    plans = []
    executions = _list_executions(spark).reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > execution_id
    ):
        plans.append(execution.physicalPlanDescription().split("== Initial Plan")[0])
    return plans


def _list_executions(spark: SparkSession) -> Any:
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    return spark._jsparkSession.sharedState().statusStore().executionsList()


def _normalise_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)
