"""Load the star schema: rebuild it, append new matches, or merge corrected ones.

Appends and merges are idempotent and safe to interrupt: each one first recovers any changes the
previous one left pending. Like the daily job, they assume a single writer.
"""

import logging
from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.feed import Feed
from goalmouth.operators.joins import key_range_filter
from goalmouth.operators.versions import first_per_key
from goalmouth.schemas import (
    DOCUMENT_SCHEMAS,
    PRIMARY_KEYS,
    STAR_TABLE_SCHEMAS,
    STORED_TABLE_SCHEMAS,
)
from goalmouth.session import run_concurrently, settings
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.landing import parse_files, read_files
from goalmouth.sources.scratch import temporary_table
from goalmouth.sources.tables import (
    COMPRESSED_PARQUET_OPTIONS,
    SMALL_PARTITION_SETTINGS,
)
from goalmouth.star import dimensions
from goalmouth.star.dimensions import dim_matches, dim_players, dim_teams, dim_time
from goalmouth.star.gathering import repartition_by_month, get_version_keys
from goalmouth.star.goals import fact_goals
from goalmouth.star.journal import JournalEntry
from goalmouth.star.matches import (
    get_current_matches,
    get_first_delivered_matches,
    build_match_versions,
    clear_lineage,
)
from goalmouth.star.store import (
    MONTH_COLUMN,
    SEGMENT_COLUMN,
    StarStore,
    select_stored_columns,
    month_partition,
    months_of,
    generate_segment_name,
    partition_columns,
)

logger = logging.getLogger(__name__)

APPEND = "append"
REPLACE = "replace"
REWRITE_MONTH = "rewrite-month"
REWRITE_TABLE = "rewrite-table"

_MATCH_TABLE_BUILDERS = {"matches": dim_matches, "time": dim_time, "goals": fact_goals}

# No table needs these match record columns, so they are neither shuffled nor journaled.
_TRANSIENT_COLUMNS = ("run_no", "landed_at", "record_no", "away_listed")

# Packs about 500 landing documents into each task, compared with 32 by default.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# Rows that were repartitioned before writing are read back at roughly one segment per task.
_SEGMENT_TASK_SETTINGS = SMALL_PARTITION_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "16m"
}


@dataclass(frozen=True)
class _Replacement:
    """Change set for one table: ``incoming`` rows replace the stored ``outgoing`` rows.

    ``added`` rows are pure inserts. They are already partitioned by month and are not reshuffled.
    """

    key: str
    outgoing: DataFrame
    incoming: DataFrame
    added: DataFrame | None = None


def rebuild(
    store: StarStore, feed: Feed, tables: Sequence[str] = tuple(STAR_TABLE_SCHEMAS)
) -> StarStore:
    """Overwrite the given tables (all five by default) with the current state of the feed."""
    match_tables = [table for table in tables if table in _MATCH_TABLE_BUILDERS]

    def write_match_tables() -> None:
        maybe_materialize = temporary_table if len(match_tables) > 1 else nullcontext
        with maybe_materialize(feed.matches) as matches:
            writes = [
                partial(store.overwrite, t, _MATCH_TABLE_BUILDERS[t](matches))
                for t in match_tables
            ]
            run_concurrently(store.spark, writes)

    recover_pending_changes(store)
    writes = [
        partial(store.overwrite, t, getattr(feed, t))
        for t in tables
        if t not in match_tables
    ]
    run_concurrently(
        store.spark, [write_match_tables, *writes] if match_tables else writes
    )
    return store


def load_folder(store: StarStore, landing_folder: str) -> None:
    """Load a folder of JSON files: append its new matches, and overwrite teams and players.

    A dimension whose subfolder is missing is left unchanged rather than truncated.
    """
    spark = store.spark
    landing = Folder(spark, landing_folder)
    if not landing.exists():
        raise FileNotFoundError(f"no landing folder at {landing_folder}")

    def load_subfolder(subfolder: str) -> None:
        files = read_files(spark, landing_folder, subfolder)
        documents = parse_files(files, subfolder).withColumnRenamed(
            "file_id", "record_id"
        )
        if subfolder == "matches":
            matches = clear_lineage(
                get_current_matches(documents), "record_id", "batch_date"
            )
            append_matches(store, matches)
        elif landing.has(subfolder):
            replace_dimension(store, subfolder, documents)

    with settings(spark, _SMALL_FILE_SETTINGS):
        run_concurrently(
            spark,
            [partial(load_subfolder, subfolder) for subfolder in DOCUMENT_SCHEMAS],
        )


def replace_dimension(store: StarStore, table: str, documents: DataFrame) -> None:
    """Overwrite ``teams`` or ``players`` with the given documents, deduplicated by id."""
    build_dimension = {"teams": dim_teams, "players": dim_players}[table]
    recover_pending_changes(store, [table])
    store.overwrite(table, build_dimension(documents))


def upsert_dimension(store: StarStore, table: str, documents: DataFrame) -> None:
    """Upsert daily batches into ``teams`` or ``players``, leaving all other rows unchanged.

    A row is never overwritten by an earlier batch, so batches can be replayed in any order.
    """
    to_dimension, season_order = {
        "teams": (dimensions.as_teams, ()),
        "players": (dimensions.as_players, dimensions.LATEST_SEASON_FIRST),
    }[table]
    order = ["batch_date DESC", "record_id DESC", *season_order, "record_no DESC"]
    key = PRIMARY_KEYS[table]
    columns = STORED_TABLE_SCHEMAS[table].names
    recover_pending_changes(store, [table])
    with temporary_table(
        to_dimension(first_per_key(documents, ["id"], order)).select(*columns)
    ) as rows:
        if rows.isEmpty():
            return
        if not store.exists(table):
            store.append(table, rows)
            return
        stored = store.read_stored(table).filter(key_range_filter(rows, key))
        existing = stored.join(rows, key, "left_semi").select(
            key, F.struct(*columns).alias("held")
        )
        is_stale_or_unchanged = F.expr("held.batch_date > batch_date") | (
            F.col("held") == F.struct(*columns)
        )
        upserts = (
            rows.join(existing, key, "left")
            .filter(~is_stale_or_unchanged.eqNullSafe(True))
            .drop("held")
        )
        with temporary_table(upserts) as changes:
            if not changes.isEmpty():
                outgoing = stored.join(changes, key, "left_semi")
                _replace_segments(store, {table: _Replacement(key, outgoing, changes)})


def append_batches(store: StarStore, match_docs: DataFrame) -> None:
    """Append whole daily batches, keeping the version of each match from its first batch."""
    recover_pending_changes(store, _MATCH_TABLE_BUILDERS)
    versions = build_match_versions(match_docs)
    first_keys = get_first_delivered_matches(match_docs).select(
        *get_version_keys(versions)
    )
    with (
        temporary_table(first_keys, COMPRESSED_PARQUET_OPTIONS) as keys,
        _stage_stored_versions(store, keys) as stored,
    ):
        new_keys = keys.join(stored, "match_id", "left_anti")
        if not new_keys.isEmpty():
            _append_selected_versions(store, versions, new_keys)


def append_matches(store: StarStore, matches: DataFrame) -> list[str]:
    """Append the match records that aren't stored yet to ``matches``, ``goals`` and ``time``.

    Returns the kickoff months of all input records.
    """
    recover_pending_changes(store, _MATCH_TABLE_BUILDERS)
    with store.journal.record(
        APPEND, {"matches": matches.drop(*_TRANSIENT_COLUMNS)}
    ) as entry:
        apply_entry = partial(_apply_append, store, entry, resuming=False)
        find_months = partial(months_of, entry.tables["matches"])
        return run_concurrently(store.spark, [find_months, apply_entry])[0]


def merge_matches(store: StarStore, match_docs: DataFrame) -> None:
    """Upsert matches with their goals and kickoffs; newer downloads replace stored versions.

    A match loaded from a file or a response has no version to compare, so it is always replaced.
    Only segments containing a replaced row are rewritten; an insert-only merge rewrites none.
    """
    recover_pending_changes(store, _MATCH_TABLE_BUILDERS)
    versions = build_match_versions(match_docs)
    latest_keys = get_current_matches(match_docs).select(*get_version_keys(versions))
    upsert_condition = "stored_record IS NULL OR record_id > stored_record"
    with ExitStack() as stack:
        stored = stack.enter_context(_stage_stored_versions(store, versions))
        upsert_keys = latest_keys.join(stored, "match_id", "left").filter(
            upsert_condition
        )
        upsert_keys = stack.enter_context(
            temporary_table(upsert_keys, COMPRESSED_PARQUET_OPTIONS)
        )
        outdated_months, upsert_count = upsert_keys.agg(
            F.collect_set(MONTH_COLUMN), F.count("*")
        ).first()
        if outdated_months:
            changes = repartition_by_month(versions, upsert_keys).drop(
                *_TRANSIENT_COLUMNS
            )
            with (
                settings(store.spark, _SEGMENT_TASK_SETTINGS),
                temporary_table(changes, COMPRESSED_PARQUET_OPTIONS) as staged_changes,
            ):
                _replace_segments(
                    store, _build_replacements(store, staged_changes, outdated_months)
                )
        elif upsert_count:
            _append_selected_versions(
                store, versions, upsert_keys.select(*latest_keys.columns)
            )


def rewrite_month(store: StarStore, table: str, month: str, rows: DataFrame) -> None:
    """Overwrite one month partition. ``rows`` may be derived from its current contents."""
    with store.journal.record(REWRITE_MONTH, {table: rows}, [month]) as entry:
        _apply_rewrite(store, entry)


def rewrite_table(store: StarStore, table: str, rows: DataFrame) -> None:
    """Overwrite a whole table. ``rows`` may be derived from its current contents."""
    with store.journal.record(REWRITE_TABLE, {table: rows}) as entry:
        _apply_overwrite(store, entry)


def recover_pending_changes(
    store: StarStore, tables: Collection[str] = tuple(STAR_TABLE_SCHEMAS)
) -> None:
    """Replay journal entries left by an interrupted job for the given tables (all by default)."""
    handlers = {
        APPEND: partial(_apply_append, resuming=True),
        REPLACE: _apply_replace,
        REWRITE_MONTH: _apply_rewrite,
        REWRITE_TABLE: _apply_overwrite,
    }
    for entry in store.journal.unfinished(tables):
        logger.warning("finishing an interrupted %s in %s", entry.action, store.root)
        handlers[entry.action](store, entry)


def _stage_stored_versions(
    store: StarStore, records: DataFrame
) -> AbstractContextManager[DataFrame]:
    stored = find_stored_versions(store, records)
    if not store.exists("matches"):
        return nullcontext(stored)
    return temporary_table(stored.hint("rebalance"))


def find_stored_versions(store: StarStore, records: DataFrame) -> DataFrame:
    """Return the stored partition, version and kickoff of the matches in a batch.

    All months are scanned, because a rescheduled match can arrive with a different month. Files are
    sorted by id, so only the data between the batch's minimum and maximum id is read.
    """
    stored = store.read_stored("matches").selectExpr(
        "match_id",
        MONTH_COLUMN,
        SEGMENT_COLUMN,
        "record_id AS stored_record",
        "date_unix AS stored_kickoff",
    )
    if store.exists("matches"):
        stored = stored.filter(key_range_filter(records, "match_id"))
    return stored.join(records, "match_id", "left_semi")


def _build_replacements(
    store: StarStore, changes: DataFrame, months: Sequence[str]
) -> dict[str, _Replacement]:
    """Build each table's change set, given the months containing the versions to be replaced."""
    updates = changes.filter(F.col(MONTH_COLUMN).isNotNull())
    inserts = changes.filter(F.col(MONTH_COLUMN).isNull())
    records = changes.drop(MONTH_COLUMN, SEGMENT_COLUMN)
    month_filter = F.col(MONTH_COLUMN).isin(*months)
    goals = store.read_stored("goals").filter(
        month_filter & key_range_filter(updates, "match_id")
    )

    unchanged = store.read_months("matches", months).join(
        updates, "match_id", "left_anti"
    )
    referenced_kickoffs = (
        unchanged.select("date_unix").union(records.select("date_unix")).distinct()
    )
    stale_kickoffs = updates.selectExpr("stored_kickoff AS date_unix").distinct()
    stale_kickoffs = stale_kickoffs.join(referenced_kickoffs, "date_unix", "left_anti")
    time = store.read_stored("time")
    return {
        "matches": _Replacement(
            "match_id", updates, dim_matches(updates), dim_matches(inserts)
        ),
        "goals": _Replacement(
            "match_id",
            goals.join(updates, "match_id", "left_semi"),
            fact_goals(updates),
            fact_goals(inserts),
        ),
        "time": _Replacement(
            "date_unix",
            time.join(stale_kickoffs, "date_unix", "left_semi"),
            dim_time(records).join(time, "date_unix", "left_anti"),
        ),
    }


def _replace_segments(
    store: StarStore, replacements: Mapping[str, _Replacement]
) -> None:
    """Journal the new contents of every segment that loses or gains a row, then apply them."""

    def build_journal_tables(table: str, change: _Replacement) -> dict[str, DataFrame]:
        partition_cols = partition_columns(table)
        outgoing = change.outgoing.select(change.key, *partition_cols).distinct()
        outgoing = stack.enter_context(temporary_table(outgoing))
        segment_ids = outgoing.agg(
            F.collect_set(F.concat_ws("/", *partition_cols))
        ).first()[0]
        segment_rows = store.read_stored(table).filter(
            F.concat_ws("/", *partition_cols).isin(segment_ids)
        )
        # An updated row stays in its existing segment unless it moves to another month.
        join_keys = [change.key, *partition_cols[:-1]]
        incoming = select_stored_columns(table, change.incoming).join(
            outgoing, join_keys, "left"
        )
        unchanged = segment_rows.join(outgoing, change.key, "left_anti")
        rows = unchanged.unionByName(incoming).hint("rebalance", *partition_cols)
        if change.added is not None:
            rows = rows.unionByName(
                select_stored_columns(table, change.added), allowMissingColumns=True
            )
        rows = rows.withColumn(
            SEGMENT_COLUMN, F.coalesce(SEGMENT_COLUMN, generate_segment_name())
        )
        return {
            table: rows,
            f"outdated_{table}": outgoing.select(*partition_cols).distinct(),
        }

    with ExitStack() as stack:
        results = run_concurrently(
            store.spark,
            [partial(build_journal_tables, *r) for r in replacements.items()],
        )
        with store.journal.record(REPLACE, ChainMap(*results)) as entry:
            _apply_replace(store, entry)


def _append_selected_versions(
    store: StarStore, versions: DataFrame, selected_keys: DataFrame
) -> None:
    """Append versions of new matches, partitioned by month before journaling and not reshuffled."""
    records = repartition_by_month(versions, selected_keys).drop(*_TRANSIENT_COLUMNS)
    with (
        settings(store.spark, _SEGMENT_TASK_SETTINGS),
        store.journal.record(APPEND, {"matches": records}) as entry,
    ):
        _write_new_matches(
            store, entry.tables["matches"], resuming=False, gathered=True
        )


def _apply_append(store: StarStore, entry: JournalEntry, resuming: bool) -> None:
    batch = entry.tables["matches"]
    with _stage_stored_versions(store, batch) as stored:
        new_matches = batch.join(stored, "match_id", "left_anti")
        if not new_matches.isEmpty():
            _write_new_matches(store, new_matches, resuming)


def _write_new_matches(
    store: StarStore, records: DataFrame, resuming: bool, gathered: bool = False
) -> None:
    def append_rows(table: str, rows: DataFrame) -> None:
        if gathered:
            rows = select_stored_columns(table, rows).withColumn(
                SEGMENT_COLUMN, generate_segment_name()
            )
        store.append(table, rows)

    goals = fact_goals(records)
    new_kickoffs = dim_time(records).join(store.read("time"), "date_unix", "left_anti")
    if resuming:
        existing_goals = store.read_months("goals", months_of(records))
        goals = goals.join(existing_goals, ["match_id", "goal_no"], "left_anti")
    appends = [
        partial(append_rows, "goals", goals),
        partial(store.append, "time", new_kickoffs),
    ]
    run_concurrently(store.spark, appends)
    # Write matches last, so a reader or resumed load never sees one without its goals and kickoff.
    append_rows("matches", dim_matches(records))


def _apply_replace(store: StarStore, entry: JournalEntry) -> None:
    replacements = [
        partial(store.replace_segments, table, rows, entry.tables[f"outdated_{table}"])
        for table, rows in entry.tables.items()
        if table in STAR_TABLE_SCHEMAS
    ]
    with settings(store.spark, _SEGMENT_TASK_SETTINGS):
        run_concurrently(store.spark, replacements)


def _apply_rewrite(store: StarStore, entry: JournalEntry) -> None:
    for table, rows in entry.tables.items():
        store.replace_month(table, entry.months[0], rows)


def _apply_overwrite(store: StarStore, entry: JournalEntry) -> None:
    for table, rows in entry.tables.items():
        store.overwrite(table, rows)
