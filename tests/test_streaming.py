"""Tests for streaming jobs under restarts, late corrections and micro-batch replays."""

import shutil
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from goalmouth.streaming import alerts, batch_table, feed_monitor
from goalmouth.streaming.incremental_load import (
    start_folder_load,
    start_incremental_load,
)
from goalmouth.streaming.runner import stream_feed_table
from goalmouth.streaming.totals import GOAL_INVOLVEMENT, WEEKLY_GOALS
from tests.compare import create_df, collect_sorted_rows
from tests.feeds import (
    day,
    make_detail_response,
    document,
    goal,
    parse_utc_datetime,
    make_listing_response,
    match,
    write_files,
    write_parquet_rows,
)


class RestartingStreamJob:
    """Test harness that restarts a streaming query for each batch of input rows."""

    def __init__(
        self, spark: SparkSession, root: Path, table: str, start: Callable
    ) -> None:
        self.spark = spark
        self.table = table
        self.start = start
        self.inbox = root / "inbox"
        self.folder = str(root / "job")

    def deliver(self, *rows: dict) -> None:
        write_parquet_rows(self.inbox / f"{uuid4()}.parquet", self.table, list(rows))
        self._catch_up()

    def repeat_last_micro_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash between sink write and checkpoint commit."""
        commits_dir = Path(self.folder, "_checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()
        assert self._catch_up() > 0

    def _catch_up(self) -> int:
        stream_df = stream_feed_table(self.spark, str(self.inbox), self.table)
        query = self.start(stream_df, folder=self.folder)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)


def test_current_rows_are_readable_after_deleting_old_generation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_GENERATION", 2)
    table = batch_table.BatchTable(spark, str(tmp_path), "key int, value int", ["key"])
    for batch_id, key in [(0, 1), (1, 2), (2, 2), (2, 2), (3, 3), (4, 3), (4, 3)]:
        table.write(batch_id, create_df(spark, "key int, value int", [(key, batch_id)]))
    shutil.rmtree(tmp_path / "00000000")
    assert collect_sorted_rows(table.current(before=4)) == [(1, 0), (2, 2), (3, 3)]
    assert collect_sorted_rows(table.current()) == [(1, 0), (2, 2), (3, 4)]


def test_generation_compaction_does_not_rewrite_older_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_GENERATION", 2)
    table = batch_table.BatchTable(spark, str(tmp_path), "key int, value int", ["key"])
    input_rows = [(key, batch_id) for batch_id, key in enumerate([1, 2, 3, 2, 4, 3, 5])]
    for row in input_rows:
        table.write(row[1], create_df(spark, "key int, value int", [row]))
    for before in (0, 3, 5, 7, None):
        assert collect_sorted_rows(table.current(before)) == sorted(
            dict(input_rows[:before]).items()
        )
    compacted_df = spark.read.parquet(str(tmp_path / "tier-1" / "00000001"))
    assert collect_sorted_rows(compacted_df, "key", "value") == [(3, 5), (4, 4)]


def test_landed_files_are_loaded_incrementally(spark, store, tmp_path):
    def write_and_load(files: dict) -> None:
        landing_dir = write_files(tmp_path / "landing", files)
        start_folder_load(store, landing_dir).awaitTermination()

    write_and_load({"matches/match_1.json": document(match(1, [goal(10)]))})
    assert collect_sorted_rows(store.read("goals"), "goal_id", "player_id") == [
        (1001, 10)
    ]
    write_and_load(
        {"matches/later.json": [document(match(n, [goal(11)])) for n in (1, 2)]}
    )
    assert collect_sorted_rows(store.read("goals"), "goal_id", "player_id") == [
        (1001, 10),
        (2001, 11),
    ]
    assert store.read("time").count() == 1


def test_incremental_load_is_idempotent_on_replay(spark, store, tmp_path):
    job = RestartingStreamJob(
        spark,
        tmp_path,
        "match_docs",
        lambda df, folder: start_incremental_load(df, store),
    )
    job.folder = store.root
    job.deliver(match(1, [goal(10)]))
    job.repeat_last_micro_batch()
    assert [store.read(table).count() for table in ("matches", "goals", "time")] == [
        1,
        1,
        1,
    ]


def test_correction_retracts_goals_and_assists_of_superseded_version(spark, tmp_path):
    job = RestartingStreamJob(spark, tmp_path, "match_docs", GOAL_INVOLVEMENT.start)
    original_match = match(1, [goal(10, assist=11)], record_id=5)
    job.deliver(original_match, match(2, [goal(10)]))
    totals_df = GOAL_INVOLVEMENT.read(spark, job.folder)
    assert collect_sorted_rows(totals_df) == [(1625, 10, 2, 0, 2), (1625, 11, 0, 1, 1)]

    job.deliver(match(1, [goal(12)], record_id=9, competition_id=None))
    job.repeat_last_micro_batch()
    stale_match = match(1, [goal(13)], record_id=7)
    job.deliver(original_match, stale_match, match(3, [goal(12)], competition_id=None))
    totals_df = GOAL_INVOLVEMENT.read(spark, job.folder)
    assert collect_sorted_rows(totals_df) == [(None, 12, 2, 0, 2), (1625, 10, 1, 0, 1)]


def test_weekly_goals_use_earliest_result_when_timestamp_tie_spans_micro_batches(
    spark, tmp_path
):
    job = RestartingStreamJob(spark, tmp_path, "match_docs", WEEKLY_GOALS.start)
    job.deliver(match(1, [goal(10)] * 3, record_id=8))
    job.deliver(
        match(1, [goal(10)], record_id=4),
        match(
            1,
            [goal(10)] * 7,
            record_id=2,
            landed_at=parse_utc_datetime("2022-02-07 06:00"),
        ),
        match(2, [goal(10)] * 20, landed_at=parse_utc_datetime("2022-02-12 15:00:00")),
        match(
            3,
            [goal(10)] * 5,
            landed_at=parse_utc_datetime("2022-02-12 15:00:00.000001"),
        ),
    )
    job.repeat_last_micro_batch()
    assert collect_sorted_rows(WEEKLY_GOALS.read(spark, job.folder)) == [
        (1625, date(2022, 1, 31), 2, 21, 1)
    ]


def test_alerts_are_emitted_once_and_never_retracted(spark, tmp_path):
    watchlist_df = create_df(
        spark, "player_id long, name string", [(10, "Ash"), (11, None)]
    )
    job = RestartingStreamJob(
        spark,
        tmp_path,
        "match_docs",
        partial(alerts.start_alerts, watched=watchlist_df),
    )
    job.deliver(
        match(1, [goal(10, assist=11), goal(10), goal(11, extra="(OG)"), goal(12)])
    )
    job.deliver(
        match(1, [goal(10), goal(11)], landed_at=parse_utc_datetime("2022-02-07 06:00"))
    )
    job.repeat_last_micro_batch()
    assert collect_sorted_rows(alerts.read_alerts(spark, job.folder)) == [
        (1, 10, "goal", datetime(2022, 2, 6, 6, 30), "Ash"),
        (1, 11, "assist", datetime(2022, 2, 6, 6, 30), None),
        (1, 11, "goal", datetime(2022, 2, 7, 6), None),
    ]


def test_listing_is_overdue_unless_detail_arrives_within_one_hour(spark, tmp_path):
    job = RestartingStreamJob(
        spark, tmp_path, "api_responses", feed_monitor.start_listing_pairs
    )
    job.deliver(
        make_detail_response(match(1)),
        make_detail_response(
            match(4), fetched_at=parse_utc_datetime("2022-02-06 05:59")
        ),
    )
    job.deliver(make_listing_response(1, 2, 3, 4))
    pairs_df = feed_monitor.read_listing_pairs(spark, job.folder)
    assert collect_sorted_rows(pairs_df.filter("overdue"), "match_id") == [
        (2,),
        (3,),
        (4,),
    ]

    job.deliver(
        make_listing_response(3, fetched_at=parse_utc_datetime("2022-02-06 06:50")),
        make_detail_response(
            match(2),
            fetched_at=parse_utc_datetime("2022-02-06 07:00:00"),
            batch_date=day(1),
        ),
        make_detail_response(
            match(3), fetched_at=parse_utc_datetime("2022-02-06 07:00:01")
        ),
    )
    pairs_df = feed_monitor.read_listing_pairs(spark, job.folder)
    assert collect_sorted_rows(pairs_df, "match_id", "detail_at") == [
        (1, datetime(2022, 2, 6, 6)),
        (2, datetime(2022, 2, 6, 7)),
        (3, None),
        (4, None),
    ]


def test_hourly_request_counts_accumulate_across_restarts(spark, tmp_path):
    job = RestartingStreamJob(
        spark, tmp_path, "api_responses", feed_monitor.start_request_counts
    )
    job.deliver(make_listing_response(1), make_detail_response(match(1), body=None))
    job.deliver(
        make_detail_response(match(1)),
        make_listing_response(fetched_at=parse_utc_datetime("2022-02-06 07:00")),
    )
    job.repeat_last_micro_batch()
    assert collect_sorted_rows(
        feed_monitor.read_request_counts(spark, job.folder, quota=2)
    ) == [
        (datetime(2022, 2, 6, 6), 3, 2, 1, True),
        (datetime(2022, 2, 6, 7), 1, 0, 0, False),
    ]


def test_request_counts_include_response_arriving_thirty_days_late(spark, tmp_path):
    job = RestartingStreamJob(
        spark, tmp_path, "api_responses", feed_monitor.start_request_counts
    )
    max_event_time = parse_utc_datetime("2022-03-08 06:00")
    job.deliver(
        make_listing_response(1), make_listing_response(2, fetched_at=max_event_time)
    )
    job.deliver(make_listing_response(3, fetched_at=max_event_time))
    job.deliver(make_listing_response(4))
    counts_df = feed_monitor.read_request_counts(spark, job.folder)
    assert collect_sorted_rows(counts_df, "hour_start", "requests") == [
        (datetime(2022, 2, 6, 6), 2),
        (datetime(2022, 3, 8, 6), 2),
    ]
