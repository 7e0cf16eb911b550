"""Helpers for creating and configuring Spark sessions and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Only the display of timestamps depends on this; calendar columns are always computed in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# One stack per session and config key: the original value, followed by the active overrides.
_overrides: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_overrides_lock = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and parallelism are left to the deployment."""
    config = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("goalmouth").config(map=config).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring each when its last override exits.

    Overrides are visible to other threads, so use this only to tune task and file sizes. Use
    ``clone_session`` for anything that could change another job's semantics or query plan.
    """
    with _overrides_lock:
        stacks = _overrides.setdefault(spark, {})
        for key, value in values.items():
            stacks.setdefault(key, [spark.conf.get(key, None)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in values.items():
                del stacks[key][stacks[key].index(value, 1)]
                remaining = stacks[key] if len(stacks[key]) > 1 else stacks.pop(key)
                if remaining[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, remaining[-1])


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Create a session in the same application, copying the settings and applying ``values``.

    Static settings keep the values they had at application startup.
    """
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_config.get(key) != value:
            # A later ``getOrCreate`` can leave a static setting in a session; ``set`` rejects it.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    for key, value in values.items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session so downstream operations use that session's settings."""
    view_name = f"rows_{uuid4().hex}"
    # A view, unlike a DataFrame, cannot have duplicate column names.
    df.toDF(*[f"_{n}" for n in range(len(df.columns))]).createGlobalTempView(view_name)
    try:
        bound_df = spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return bound_df.toDF(*df.columns)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
