"""Tests that loads are idempotent and store the same data when batched or resumed after a crash."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from goalmouth.plans import compaction, daily, history, load, receipts, staging
from goalmouth.quality import gate
from goalmouth.schemas import STAR_TABLE_SCHEMAS
from goalmouth.star.store import SEGMENT_COLUMN, StarStore
from tests.compare import collect_sorted_rows
from tests.feeds import (
    list_data_files,
    day,
    document,
    to_epoch_seconds,
    goal,
    match,
    response,
    season,
    team,
    write_files,
)

JANUARY = "2022-01-15 15:00"
FEBRUARY = "2022-02-05 15:00"
MARCH = "2022-03-05 15:00"

FIRST_DAY_MATCHES = [
    match(1, [goal(10, "56"), goal(10, "7")], [goal(20, "7")], JANUARY),
    match(2, [goal(11)], kickoff=FEBRUARY, status="suspended"),
    match(3, [goal(12)], kickoff=None),
]
SECOND_DAY_MATCHES = [
    match(2, kickoff=MARCH, batch_date=day(1)),
    match(4, away=[goal(21)], kickoff=MARCH, batch_date=day(1)),
    match(5, [goal(13)], kickoff="2022-04-01 12:00", batch_date=day(1)),
]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class CrashingStore(StarStore):
    """Store that crashes on writes to the given table. Overwrites delete the old files first."""

    def __init__(self, store: StarStore, table: str) -> None:
        super().__init__(store.spark, store.root)
        self.table = table

    def append(self, table, df):
        if table == self.table:
            raise SimulatedCrash
        super().append(table, df)

    def overwrite(self, table, df):
        if table == self.table:
            shutil.rmtree(self.path(table))
            raise SimulatedCrash
        super().overwrite(table, df)

    def replace_month(self, table, month, df):
        if table == self.table:
            shutil.rmtree(f"{self.path(table)}/kickoff_month={month}")
            raise SimulatedCrash
        super().replace_month(table, month, df)

    def replace_segments(self, table, df, stale_segments_df):
        if table == self.table:
            for *month, segment in stale_segments_df.collect():
                partition_dirs = [
                    *(f"kickoff_month={value}" for value in month),
                    f"segment={segment}",
                ]
                shutil.rmtree(Path(self.path(table), *partition_dirs))
            raise SimulatedCrash
        super().replace_segments(table, df, stale_segments_df)


def snapshot_tables(store: StarStore) -> dict[str, list[tuple]]:
    tables = ("matches", "goals", "time")
    return {
        table: collect_sorted_rows(store.read_stored(table).drop(SEGMENT_COLUMN))
        for table in tables
    }


@pytest.fixture(scope="module")
def docs(make_feed):
    return lambda *rows: make_feed(match_docs=list(rows)).table("match_docs")


@pytest.fixture(scope="module")
def rebuilt_from(spark, make_feed):
    return lambda *rows: snapshot_tables(
        load.rebuild(StarStore(spark), make_feed(match_docs=list(rows)))
    )


@pytest.fixture(scope="module")
def after_appending(rebuilt_from):
    return rebuilt_from(*FIRST_DAY_MATCHES, *SECOND_DAY_MATCHES[1:])


@pytest.fixture(scope="module")
def after_merging(rebuilt_from):
    return rebuilt_from(*FIRST_DAY_MATCHES, *SECOND_DAY_MATCHES)


def test_goals_are_numbered_in_numeric_clock_order(store, docs):
    home_goals = [
        goal(1, "100"),
        goal(2, "HT"),
        goal(3, "45+3"),
        goal(4, "45"),
        goal(4, "45"),
    ]
    load.append_batches(
        store, docs(match(9, home_goals, [goal(5, "46"), goal(6, "45"), goal(7, "7")]))
    )
    assert collect_sorted_rows(
        store.read("goals"), "goal_id", "player_id", "team_id"
    ) == [
        (9001, 7, 2),
        (9002, 4, 1),
        (9003, 4, 1),
        (9004, 6, 2),
        (9005, 3, 1),
        (9006, 5, 2),
        (9007, 1, 1),
        (9008, 2, 1),
    ]


def test_append_inserts_only_new_matches_and_preserves_existing_files(
    store, docs, after_appending
):
    load.append_batches(store, docs(*FIRST_DAY_MATCHES, FIRST_DAY_MATCHES[0]))
    first_batch_files = list_data_files(store.root)
    load.append_batches(store, docs(*SECOND_DAY_MATCHES))
    all_files = list_data_files(store.root)
    load.append_batches(store, docs(*SECOND_DAY_MATCHES))
    load.append_batches(store, docs())

    assert first_batch_files < all_files == list_data_files(store.root)
    assert snapshot_tables(store) == after_appending
    assert collect_sorted_rows(receipts.rows_per_month(store)) == [
        (None, 1, 1, 0, 1),
        ("2022-01", 1, 3, 1, 3),
        *[(month, 1, 1, 1, 1) for month in ("2022-02", "2022-03", "2022-04")],
    ]


def test_append_deduplicates_kickoff_times_across_batches(store, docs):
    load.append_batches(store, docs(match(1, [goal(10)])))
    load.append_batches(
        store, docs(match(2, batch_date=day(1)), match(3, kickoff=None))
    )
    columns = ("match_id", "batch_date", "goal_rows", "time_rows")
    actual = collect_sorted_rows(receipts.appended_matches(store), *columns)
    assert actual == [(1, day(0), 1, 1), (2, day(1), 0, 1), (3, day(0), 0, 0)]


@pytest.mark.parametrize("table", ["goals", "time", "matches"])
def test_retry_completes_interrupted_append(store, docs, after_appending, table):
    load.append_batches(store, docs(*FIRST_DAY_MATCHES))
    with pytest.raises(SimulatedCrash):
        load.append_batches(CrashingStore(store, table), docs(*SECOND_DAY_MATCHES))
    assert snapshot_tables(store) != after_appending
    load.append_batches(store, docs(*SECOND_DAY_MATCHES))
    assert snapshot_tables(store) == after_appending


def test_load_with_different_input_recovers_partially_written_table(
    store, docs, after_appending
):
    with pytest.raises(SimulatedCrash):
        load.append_batches(CrashingStore(store, "matches"), docs(*FIRST_DAY_MATCHES))
    shutil.rmtree(f"{store.path('goals')}/kickoff_month=2022-01")
    load.append_batches(store, docs(*SECOND_DAY_MATCHES))
    assert snapshot_tables(store) == after_appending


def test_unreadable_input_leaves_no_rows_or_pending_changes(store, docs):
    unreadable_df = docs(*FIRST_DAY_MATCHES).filter(
        "assert_true(id < 3, 'bad input') IS NULL"
    )
    with pytest.raises(PySparkException, match="bad input"):
        load.append_batches(store, unreadable_df)
    assert not list(store.journal.unfinished(STAR_TABLE_SCHEMAS))
    assert snapshot_tables(store) == {"matches": [], "goals": [], "time": []}


def test_next_write_does_not_commit_orphaned_task_files(store, docs, after_appending):
    with pytest.raises(SimulatedCrash):
        load.append_batches(CrashingStore(store, "matches"), docs(*FIRST_DAY_MATCHES))
    # Simulate the application being killed after task commit but before job commit.
    task_output_dir = Path(
        store.path("goals"), "_temporary", "0", "task_20220206_0001_m_000000"
    )
    task_output_dir.mkdir(parents=True)
    for partition_dir in Path(store.path("goals")).glob("kickoff_month=*"):
        partition_dir.rename(task_output_dir / partition_dir.name)
    load.append_batches(store, docs(*SECOND_DAY_MATCHES))
    assert snapshot_tables(store) == after_appending


def test_merge_removes_stale_rows_for_rescheduled_match_with_annulled_goals(
    store, docs, after_merging
):
    load.merge_matches(store, docs(*FIRST_DAY_MATCHES))
    january_files = {
        path for path in list_data_files(store.root) if "=2022-01" in str(path)
    }
    load.merge_matches(store, docs(*SECOND_DAY_MATCHES))

    assert snapshot_tables(store) == after_merging
    assert (to_epoch_seconds(FEBRUARY),) not in collect_sorted_rows(
        store.read("time"), "date_unix"
    )
    assert january_files and january_files <= list_data_files(store.root)


def test_merge_ignores_duplicate_and_stale_records(store, docs, after_merging):
    load.merge_matches(store, docs(*SECOND_DAY_MATCHES))
    load.merge_matches(store, docs(*FIRST_DAY_MATCHES))
    files_before = list_data_files(store.root)
    load.merge_matches(store, docs(*FIRST_DAY_MATCHES, *SECOND_DAY_MATCHES))
    assert list_data_files(store.root) == files_before
    assert snapshot_tables(store) == after_merging


def test_retrying_interrupted_merge_preserves_unrelated_matches(
    store, docs, rebuilt_from
):
    unrelated_match = match(6, [goal(14)], kickoff=FEBRUARY)
    load.merge_matches(store, docs(*FIRST_DAY_MATCHES, unrelated_match))
    with pytest.raises(SimulatedCrash):
        load.merge_matches(CrashingStore(store, "goals"), docs(*SECOND_DAY_MATCHES))
    load.merge_matches(store, docs(*SECOND_DAY_MATCHES))
    assert snapshot_tables(store) == rebuilt_from(
        *FIRST_DAY_MATCHES, *SECOND_DAY_MATCHES, unrelated_match
    )


def test_correction_does_not_rewrite_other_files_in_month_partition(
    store, docs, rebuilt_from
):
    unrelated_match = match(1, [goal(10)], kickoff="2022-02-20 12:00")
    suspended_match = match(2, [goal(11)], kickoff=FEBRUARY, status="suspended")
    completed_match = match(2, [goal(11), goal(12)], kickoff=FEBRUARY)
    load.merge_matches(store, docs(unrelated_match))
    unchanged_files = list_data_files(store.root)
    load.merge_matches(store, docs(suspended_match))
    unchanged_files |= list_data_files(store.path("time"))
    load.merge_matches(store, docs(completed_match))

    assert snapshot_tables(store) == rebuilt_from(unrelated_match, completed_match)
    assert (
        unchanged_files < list_data_files(store.root)
        and len(list_data_files(store.root) - unchanged_files) == 2
    )


def test_recovery_preserves_goals_with_hash_key_collisions(store, docs, monkeypatch):
    monkeypatch.setattr("goalmouth.star.goals.goal_id", lambda: F.lit(-7).cast("long"))
    load.append_batches(store, docs(match(-1, [goal(10)])))
    with pytest.raises(SimulatedCrash):
        load.append_batches(CrashingStore(store, "goals"), docs(match(-2, [goal(11)])))
    load.recover_pending_changes(store)
    assert collect_sorted_rows(store.read("goals"), "match_id") == [(-2,), (-1,)]
    with pytest.raises(gate.QualityError, match="2 goals share the goal_id -7"):
        gate.enforce_unique_goal_ids(store)


def test_dimension_refresh_upserts_in_any_order_without_losing_rows(store, make_feed):
    seasons = [
        {"id": 10, "known_as": "AB"[n], "last_match_timestamp": n} for n in (0, 1)
    ]
    feed = make_feed(
        team_docs=[team(1, "First", country="Norland"), team(2, "Second")],
        api_responses=[
            response("team", {"id": 1, "name": "Later"}, batch_date=day(1)),
            response(
                "team", [{"id": 1, "name": "Earlier"}, {"id": 3}], batch_date=day(0)
            ),
            response("player", seasons[::-1], batch_date=day(0)),
        ],
    )
    first_batch_df, second_batch_df = history.split_by_batch_date(
        feed.table("api_responses"), 2
    )
    load.rebuild(store, feed, ["teams", "players"])
    with pytest.raises(SimulatedCrash):
        daily.refresh_dimensions(first_batch_df, CrashingStore(store, "teams"))
    daily.refresh_dimensions(second_batch_df, store)
    files_before = list_data_files(store.root)
    for batch_df in (first_batch_df, second_batch_df):
        daily.refresh_dimensions(batch_df, store)

    assert list_data_files(store.root) == files_before
    assert collect_sorted_rows(receipts.refreshed_members(store)) == [
        ("player", 10, "B", None, None, day(0)),
        ("team", 1, "Later", None, None, day(1)),
        ("team", 2, "Second", None, None, None),
        ("team", 3, None, None, None, day(0)),
    ]


@pytest.fixture
def fragmented(store, docs) -> StarStore:
    load.append_batches(store, docs(*FIRST_DAY_MATCHES))
    load.append_batches(store, docs(match(7, [goal(15)], [goal(22)], JANUARY)))
    return store


def test_compaction_merges_files_without_changing_rows(fragmented):
    snapshot = snapshot_tables(fragmented)
    february_files = list_data_files(
        f"{fragmented.path('goals')}/kickoff_month=2022-02"
    )
    assert collect_sorted_rows(compaction.compact_goal_history(fragmented)) == [
        (None, 1, 1, 1, 1, 1),
        ("2022-01", 5, 3, 2, 2, 1),
        ("2022-02", 1, 1, 1, 1, 1),
    ]
    assert snapshot_tables(fragmented) == snapshot
    assert february_files <= list_data_files(fragmented.root)


def test_compaction_detects_small_files_in_partition_with_large_file(fragmented, docs):
    load.append_batches(
        fragmented, docs(match(8, [*map(goal, range(9_000))], kickoff=JANUARY))
    )
    file_sizes = [
        path.stat().st_size for path in list_data_files(fragmented.path("goals"))
    ]
    assert ("2022-01", 3, 1) in collect_sorted_rows(
        compaction.compact(fragmented, "goals", max(file_sizes) // 4)
    )


def test_interrupted_compaction_recovers_without_data_loss(fragmented):
    snapshot = snapshot_tables(fragmented)
    with pytest.raises(SimulatedCrash):
        compaction.compact(CrashingStore(fragmented, "goals"), "goals")
    load.recover_pending_changes(fragmented)
    assert snapshot_tables(fragmented) == snapshot


def test_dimension_compaction_is_idempotent_and_preserves_lineage(fragmented, docs):
    load.append_batches(fragmented, docs(*SECOND_DAY_MATCHES))
    snapshot = snapshot_tables(fragmented)
    file_count = fragmented.read_files("time").count()
    assert file_count > 1
    assert compaction.compact_dimension(fragmented, "time", small_file_bytes=1) == (
        file_count,
        file_count,
    )
    assert compaction.compact_dimension(fragmented, "time") == (file_count, 1)
    assert snapshot_tables(fragmented) == snapshot

    compacted_files = list_data_files(fragmented.path("time"))
    assert compaction.compact_dimension(fragmented, "time") == (1, 1)
    assert list_data_files(fragmented.path("time")) == compacted_files


def test_next_load_restores_dimension_after_interrupted_compaction(fragmented, docs):
    load.append_batches(fragmented, docs(*SECOND_DAY_MATCHES))
    snapshot = snapshot_tables(fragmented)
    with pytest.raises(SimulatedCrash):
        compaction.compact_dimension(CrashingStore(fragmented, "time"), "time")
    assert not fragmented.exists("time")
    load.append_batches(fragmented, docs(*SECOND_DAY_MATCHES))
    assert snapshot_tables(fragmented) == snapshot


def test_compacting_empty_store_is_noop(store):
    assert compaction.compact_goal_history(store).collect() == []
    assert compaction.compact_store(store) == dict.fromkeys(STAR_TABLE_SCHEMAS, (0, 0))


def test_rebuild_overwrites_all_existing_rows(store, make_feed):
    initial_feed = make_feed(
        match_docs=FIRST_DAY_MATCHES, team_docs=[team(1)], player_seasons=[season(1)]
    )
    load.rebuild(store, initial_feed)
    load.rebuild(store, make_feed(match_docs=[match(8)], team_docs=[team(2)]))
    counts = {table: store.read(table).count() for table in STAR_TABLE_SCHEMAS}
    assert counts == {"matches": 1, "time": 1, "goals": 0, "teams": 1, "players": 0}


def test_load_folder_is_idempotent_with_corrupt_file_and_no_away_goals(store, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {
            "matches/match_1.json": document(match(1, [goal(10), goal(11)])),
            # Synthetic corrupt file: the JSON is deliberately truncated.
            "matches/match_2.json": '{"id": 2, "homeID"',
            "teams/team_1.json": [
                document(team(1, "Old name")),
                document(team(1, "New name")),
            ],
            "players/player_10.json": [document(season(10, club_team_id=1))],
        },
    )
    for _ in range(2):
        load.load_folder(store, landing_dir)
        coverage_df = receipts.dimension_coverage(store).drop("ko_ts")
        assert collect_sorted_rows(coverage_df) == [(1, "New name", None, 2, 1, 1)]


def test_load_folder_overwrites_only_dimensions_present_in_input(store, tmp_path):
    dimension_files = {
        "teams/team_1.json": {"id": 1},
        "players/player_10.json": {"id": 10},
    }
    load.load_folder(store, write_files(tmp_path / "first", dimension_files))
    load.load_folder(
        store, write_files(tmp_path / "second", {"teams/team_2.json": {"id": 2}})
    )
    assert collect_sorted_rows(store.read("teams"), "team_id") == [(2,)]
    assert collect_sorted_rows(store.read("players"), "player_id") == [(10,)]


def test_staging_rerun_overwrites_its_date_partition_even_when_empty(
    spark, docs, tmp_path
):
    staging_dir = str(tmp_path / "staged")
    staging.stage_runs(
        docs(*[match(n, batch_date=day(n % 3)) for n in range(6)]), staging_dir
    )
    unchanged_files = list_data_files(Path(staging_dir) / f"batch_date={day(0)}")
    reruns_df = docs(
        match(1, batch_date=day(1), run_no=2), match(None, batch_date=day(2), run_no=2)
    )
    for _ in range(2):
        staging.stage_runs(reruns_df, staging_dir)
        assert collect_sorted_rows(
            staging.read_staged(spark, staging_dir), "id", "run_no"
        ) == [(0, 1), (1, 2), (3, 1)]
    assert unchanged_files and unchanged_files <= list_data_files(staging_dir)
