"""Read-only SQL over the star schema, whose tables are registered in a temporary database.

Spark resolves all identifiers through its catalog, so queries run without being rewritten.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import product
from threading import Lock

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from goalmouth.schemas import STAR_TABLE_SCHEMAS
from goalmouth.session import bind_to_session, run_concurrently, clone_session
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.scratch import create_scratch_folder
from goalmouth.sources.tables import read_table, write_table
from goalmouth.star.store import StarStore

DATABASE = "star"

GOALS_BY_YEAR_CONTINENT_POSITION = """
SELECT k.year, t.continent, p.position,
       count(*) AS goals,
       count(DISTINCT g.player_id) AS scorers,
       count(DISTINCT g.match_id) AS matches
FROM goals g
JOIN matches m ON m.match_id = g.match_id
JOIN "time" k ON k.date_unix = g.date_unix
JOIN teams t ON t.team_id = g.team_id
JOIN players p ON p.player_id = g.player_id
WHERE m.status = 'complete'
GROUP BY k.year, t.continent, p.position
"""

SAVED_REPORTS = {
    "no_late_goal": (
        "WITH goals AS (SELECT * FROM star.goals WHERE minute > 45) "
        "SELECT match_id FROM star.goals EXCEPT SELECT match_id FROM goals"
    ),
    "both_scored": (
        "SELECT match_id FROM goals star WHERE EXISTS "
        "(SELECT 1 FROM goals g WHERE g.match_id = star.match_id AND g.side <> star.side)"
    ),
    "sundays": (
        """/* scout's list */ SELECT match_id FROM star.matches m, "star"."time" t """
        "WHERE m.date_unix = t.date_unix AND t.weekday = 1 AND m.status = 'complete'; -- all"
    ),
}

# All sessions of an application share one catalog, so only one may register a store at a time.
_catalog_lock = Lock()

_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


class NotAQuery(ValueError):
    """Raised when the SQL text is not a single query."""


class UnfitReport(ValueError):
    """Raised when a report's name or output path is invalid."""


@contextmanager
def published(store: StarStore, database: str = DATABASE) -> Iterator[SparkSession]:
    """Yield a session whose current database holds the five tables until the context exits.

    The tables are external, so a query planned inside the context can still run after it exits.
    If the database already exists, this raises without modifying it.
    """
    spark = clone_session(store.spark, _ANSI_QUOTING_SETTINGS)
    quoted_name = "`" + database.replace("`", "``") + "`"
    database_dir = create_scratch_folder(spark, "database")

    def register_table(table: str) -> None:
        path = Folder(
            spark, store.path(table) if store.exists(table) else database_dir
        ).location
        schema = STAR_TABLE_SCHEMAS[table]
        spark.catalog.createTable(
            table, path, "parquet", schema, recursiveFileLookup="true"
        )

    with _catalog_lock:
        spark.sql(
            f"CREATE DATABASE {quoted_name} LOCATION :home",
            {"home": Folder(spark, database_dir).location},
        )
        try:
            spark.sql(f"USE {quoted_name}")
            run_concurrently(
                spark, [partial(register_table, table) for table in STAR_TABLE_SCHEMAS]
            )
            yield spark
        finally:
            spark.sql("USE default")
            spark.sql(f"DROP DATABASE {quoted_name} CASCADE")


def plan_read_only_query(spark: SparkSession, query: str) -> DataFrame:
    """Plan a query, rejecting any other kind of statement without executing it."""
    try:
        spark.sql(f"DESCRIBE QUERY {query}")
    except AnalysisException as error:
        # With empty or single-word input, Spark parses this as describing a table named QUERY.
        relation = (error.getMessageParameters() or {}).get("relationName")
        if isinstance(error, ParseException) or relation == "`QUERY`":
            raise NotAQuery(f"not a valid query: {query}") from error
        raise
    return spark.sql(query)


def run_sql(store: StarStore, query: str, database: str = DATABASE) -> DataFrame:
    """Run a query over the five tables. Qualifying table names with ``database`` is optional."""
    with published(store, database) as spark:
        return bind_to_session(plan_read_only_query(spark, query), store.spark)


def save_reports(
    store: StarStore, reports: Mapping[str, str], folder: str, database: str = DATABASE
) -> dict[str, DataFrame]:
    """Run named queries, overwrite ``<folder>/<name>`` with each result, and read the results back.

    Nothing is written unless every query is valid.
    """
    if invalid_names := [
        name for name in reports if not re.fullmatch(r"[^\W_][\w -]*", name)
    ]:
        raise UnfitReport(
            f"{invalid_names[0]!r} cannot be the name of a report's folder"
        )
    report_paths = {
        name: Folder(store.spark, f"{folder}/{name}").location for name in reports
    }
    table_paths = [
        Folder(store.spark, store.path(table)).location for table in STAR_TABLE_SCHEMAS
    ]
    for report_path, table_path in product(report_paths.values(), table_paths):
        if f"{report_path}/".startswith(f"{table_path}/") or table_path.startswith(
            f"{report_path}/"
        ):
            raise UnfitReport(
                f"a report saved at {report_path} would change the stored tables"
            )

    with published(store, database) as spark:
        results = {
            name: plan_read_only_query(spark, query) for name, query in reports.items()
        }
    write_tasks = [
        partial(write_table, results[name], report_paths[name], "overwrite")
        for name in reports
    ]
    run_concurrently(spark, write_tasks)
    return {
        name: read_table(store.spark, report_paths[name], results[name].schema)
        for name in reports
    }
