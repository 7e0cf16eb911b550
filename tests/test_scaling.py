"""Test the physical plan properties that determine whether jobs scale."""

import re
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.analytics import queries as reports
from goalmouth.analytics.stored import REPORTS, stored_report
from goalmouth.catalog import get_all_queries, discover_queries
from goalmouth.feed import Feed
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.sequences import assign_range_blocks
from goalmouth.operators.versions import first_per_key
from goalmouth.plans.daily import count_added_rows
from goalmouth.plans.load import (
    append_batches,
    merge_matches,
    rebuild,
    find_stored_versions,
)
from goalmouth.session import settings
from goalmouth.sources.scratch import materialize
from goalmouth.sources.tables import write_table
from goalmouth.star.gathering import repartition_by_month
from goalmouth.star.goals import fact_goals
from goalmouth.streaming.batch_table import BatchTable
from tests.compare import (
    create_df,
    get_last_execution_id,
    get_plans_since,
    collect_sorted_rows,
)
from tests.feeds import list_data_files, day, goal, match, season, team

# Simulate cluster execution on large data by scaling thresholds down to test size.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def capture_physical_plans(spark, job: Callable[[], object]) -> list[str]:
    """Run the job and return the physical plan of each action it triggers."""
    last_execution_id = get_last_execution_id(spark)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        job()
    return get_plans_since(spark, last_execution_id)


def make_skewed_df(spark) -> DataFrame:
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 5000 END AS key"
    return spark.range(300_000, numPartitions=16).selectExpr(
        "id", "xxhash64(id) AS payload", key_expr
    )


@pytest.mark.parametrize("name", discover_queries("analytics"))
def test_reports_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    spark, awkward_dir, name
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(
            discover_queries("analytics")[name](spark, awkward_dir)
        )
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_fact_goals_uses_one_scan_and_one_shuffle(spark, awkward_dir):
    plan = get_physical_plan(fact_goals(Feed(spark, awkward_dir).matches))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_fact_goals_does_not_shuffle_materialized_matches(spark, awkward_dir):
    assert "Exchange" not in get_physical_plan(
        fact_goals(materialize(Feed(spark, awkward_dir).matches))
    )


def test_match_versions_are_partially_deduplicated_before_shuffle(spark, awkward_dir):
    pre_shuffle_plan = get_physical_plan(Feed(spark, awkward_dir).matches).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_top_scorers_prunes_unused_nested_goal_fields(spark, awkward_dir):
    goals_type = "array<struct<player_id:bigint>>"
    read_schema = f"record_id:bigint,id:bigint,team_a_goal_details:{goals_type},team_b_goal_details:{goals_type}"
    assert f"ReadSchema: struct<{read_schema}>" in get_physical_plan(
        reports.top_scorers(spark, awkward_dir)
    )


def test_date_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "GreaterThanOrEqual(date_unix," in get_physical_plan(
        reports.matches_on_day(spark, awkward_dir)
    )


def test_read_months_prunes_partitions(store, make_feed):
    rebuild(store, make_feed(match_docs=[match(1, [goal(10)])]), ["goals"])
    plan = get_physical_plan(store.read_months("goals", ["2022-02"]))
    assert re.search(r"PartitionFilters: \[[^]]*2022-02", plan)


def test_match_details_uses_one_scan_and_one_shuffle(spark, awkward_dir):
    plan = get_physical_plan(reports.match_details(spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("quality_gate", "match_docs"),
        ("team_goal_share", "match_docs"),
        ("player_club_spells", "player_seasons"),
    ],
)
def test_job_scans_source_table_once(spark, awkward_dir, name, table):
    plans = capture_physical_plans(
        spark, lambda: get_all_queries()[name](spark, awkward_dir).collect()
    )
    assert "".join(plans).count(f"/{table}.parquet") == 1


@pytest.mark.parametrize("name", REPORTS)
def test_stored_report_prunes_partitions_outside_month_range(awkward_store, name):
    plans = capture_physical_plans(
        awkward_store.spark,
        lambda: stored_report(awkward_store, name, "2022-01", "2022-02").head(),
    )
    scans = re.findall(r"FileScan .*/(?:goals|matches)\].*", "".join(plans))
    assert all(
        re.search(r"PartitionFilters: \[[^]]*2022-01[^]]*2022-02", scan)
        for scan in scans
    )
    assert scans or name == "squad_profile"


def test_find_stored_versions_pushes_down_match_id_range(spark, awkward_store):
    plan = get_physical_plan(
        find_stored_versions(
            awkward_store, create_df(spark, "match_id long", [(5,), (9,)])
        )
    )
    assert "GreaterThanOrEqual(match_id,5), LessThanOrEqual(match_id,9)" in plan


def test_count_added_rows_pushes_down_batch_date_and_prunes_partitions(awkward_store):
    plan = get_physical_plan(count_added_rows(awkward_store, [day(0)], ["2022-02"]))
    assert plan.count(f"EqualTo(batch_date,{day(0)})") == plan.count("FileScan") == 3
    assert len(re.findall(r"PartitionFilters: \[[^]]*2022-02", plan)) == 2


def test_each_elo_iteration_scans_one_month_partition(spark, make_feed):
    feed = make_feed(
        match_docs=[match(n, kickoff=f"2022-0{n}-01 12:00") for n in (1, 2)]
    )
    plans = capture_physical_plans(
        spark, lambda: get_all_queries()["team_elo_ratings"](spark, feed.data_dir)
    )
    scans = re.findall(
        r"parquet \[[^]]*score.*PartitionFilters: (\[[^]]*)", "".join(plans)
    )
    assert sorted(re.findall("2022-..", scan) for scan in scans) == [
        ["2022-01"],
        ["2022-02"],
    ]


def test_streaming_state_read_pushes_down_batch_key_range(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key long", ["key"])
    table.write(0, create_df(spark, "key long", [(None,), (1,), (5,), (7,), (20,)]))
    history_df = table.history(
        1, among=create_df(spark, "key long", [(5,), (9,), (None,)])
    )
    assert "GreaterThanOrEqual(key,5),LessThanOrEqual(key,9)" in get_physical_plan(
        history_df
    )
    assert collect_sorted_rows(history_df, "key") == [(None,), (5,)]


def test_micro_batch_scans_ledger_once(spark, awkward_dir):
    plans = capture_physical_plans(
        spark, lambda: get_all_queries()["stream_weekly_goals"](spark, awkward_dir)
    )
    assert len(re.findall("FileScan .*/ledger/", "".join(plans))) == 1


@pytest.mark.parametrize(
    "order",
    [["0 AS date_unix", "id AS match_id"], ["xxhash64(id) AS record_id"]],
    ids=["hot on one day", "sparse ids"],
)
def test_assign_range_blocks_splits_hot_keys(spark, order):
    df = make_skewed_df(spark).filter("key IS NOT NULL").selectExpr("key", *order)
    with settings(spark, LARGE_DATA_CONF):
        blocks = (
            assign_range_blocks(df, "key", df.columns[1:])
            .groupBy("key", "block")
            .count()
            .collect()
        )
    assert max(size for *_, size in blocks) < 20_000
    assert len(blocks) < 5_000 + 32


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_splits_hot_keys_across_tasks(spark, how):
    versions_df = spark.range(10_000).selectExpr("id % 5000 AS key", "id AS version")
    dimension_df = first_per_key(versions_df, ["key"], ["version"])
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(
            make_skewed_df(spark), dimension_df, ["key"], how, spread_nulls_by="id"
        )
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("payload")
        )
        partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == (300_000 if how == "left" else 200_000)
    assert max(partition_sizes) < 20_000


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = make_skewed_df(spark).withColumn("day", F.expr("if(key = 0, 0, 1 + id % 200)"))
    with settings(spark, LARGE_DATA_CONF):
        write_table(df, str(tmp_path), "append", "day")
    assert len(list_data_files(tmp_path / "day=0")) >= 8


def test_star_view_combines_team_and_player_lookups(spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(reports.goal_star_view(spark, awkward_dir))
    assert (plan.count("/match_docs.parquet"), plan.count("Join")) == (2, 2)


def test_star_view_distinguishes_team_and_player_with_same_id(spark, make_feed):
    feed = make_feed(
        match_docs=[
            match(1, [goal(1, assist=2)]),
            match(2, [goal(-1)], homeid=-1, awayid=-1),
        ],
        team_docs=[team(1, "Harbour Town"), team(-1, "Guests")],
        player_seasons=[
            season(1, "Ash Vale"),
            season(2, "Kit Moor"),
            season(-1, "Nobody"),
        ],
    )
    view_df = reports.goal_star_view(spark, feed.data_dir)
    assert collect_sorted_rows(
        view_df, "match_id", "scorer_name", "assist_name", "home_team", "away_team"
    ) == [
        (1, "Ash Vale", "Kit Moor", "Harbour Town", None),
        (2, None, None, "Guests", "Guests"),
    ]


def test_elo_ratings_are_never_broadcast(spark, make_feed):
    feed = make_feed(
        match_docs=[match(n, kickoff=f"2022-0{n}-01 12:00") for n in (1, 2, 3, 4)]
    )
    elo_query = get_all_queries()["team_elo_ratings"]
    plans = "".join(
        capture_physical_plans(spark, lambda: elo_query(spark, feed.data_dir).collect())
    )
    assert "SortMergeJoin" in plans
    assert "Broadcast" not in plans


def find_month_shuffles(plans: list[str]) -> list[str]:
    """Return the Exchange nodes that repartition all of a load's rows by month."""
    pattern = r"Exchange (?:hashpartitioning\(\w*_month#\d+, \d+\)|.*_task#)"
    return re.findall(pattern, "".join(plans))


def test_append_repartitions_once_for_all_tables(spark, store, make_feed):
    rescheduled = match(1, kickoff="2022-03-05 15:00", batch_date=day(1))
    feed = make_feed(
        match_docs=[match(1, [goal(10)]), rescheduled, match(2, [goal(11)])]
    )
    plans = capture_physical_plans(
        spark, lambda: append_batches(store, feed.table("match_docs"))
    )
    assert len(find_month_shuffles(plans)) == 1
    for table in ("matches", "goals"):
        assert collect_sorted_rows(
            store.read_months(table, ["2022-02"]), "match_id"
        ) == [(1,), (2,)]
        assert len(list_data_files(store.path(table))) == 1


def test_repartition_by_month_splits_large_months_and_deduplicates(spark):
    key_exprs = ["id % 1000 AS match_id", "id % 2000 AS record_id"]
    versions_df = spark.range(4000).selectExpr(
        *key_exprs, "if(id % 1000 < 900, 0L, NULL) AS date_unix"
    )
    latest_df = (
        versions_df.filter("record_id >= 1000")
        .distinct()
        .withColumn("note", -F.col("match_id"))
    )
    repartitioned_df = repartition_by_month(
        versions_df.withColumn("body", F.col("record_id")), latest_df, 400
    )
    rows = collect_sorted_rows(
        repartitioned_df.withColumn("task", F.spark_partition_id())
    )
    assert [(row[0], *row[3:5]) for row in rows] == [
        (n, n + 1000, -n) for n in range(1000)
    ]
    partition_sizes = Counter((row[2], row[5]) for row in rows)
    assert (
        len(partition_sizes)
        == len({partition_id for _, partition_id in partition_sizes})
        == 10
    )
    assert max(partition_sizes.values()) < 150


def test_merge_selects_versions_without_shuffling_full_records(spark, store, make_feed):
    append_batches(
        store, make_feed(match_docs=[match(1, [goal(10)])]).table("match_docs")
    )
    rescheduled = match(1, [goal(11)], kickoff="2022-03-05 15:00")
    feed = make_feed(
        match_docs=[
            rescheduled,
            rescheduled,
            match(2, [goal(12)]),
            match(2, [goal(13)]),
        ]
    )
    plans = capture_physical_plans(
        spark, lambda: merge_matches(store, feed.table("match_docs"))
    )
    full_record_plans = [
        plan for plan in plans if re.search(r"/match_docs\.parquet.*stadium_name", plan)
    ]
    assert [plan.count("Exchange") for plan in full_record_plans] == [1]
    assert collect_sorted_rows(
        store.read_stored("goals"), "match_id", "player_id", "kickoff_month"
    ) == [
        (1, 11, "2022-03"),
        (2, 13, "2022-02"),
    ]
