"""Tests for file ingestion and export. Malformed contents and unsafe paths are synthetic."""

import json
import os
from unittest.mock import Mock

import pytest

from goalmouth.plans import queries as plans
from goalmouth.quality import queries as quality
from goalmouth.sources import landing
from goalmouth.sources.key_lists import read_key_lists
from goalmouth.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_root,
)
from goalmouth.star.dimensions import league_seasons
from tests.compare import create_df, collect_sorted_rows, run_in_duckdb
from tests.feeds import (
    list_data_files,
    goal,
    make_landed_file,
    match,
    response,
    season,
    team,
    write_files,
)


def test_scan_returns_only_complete_documents_with_an_id(spark, tmp_path):
    landing_dir = write_files(
        tmp_path,
        {
            "players/player_1.json": [
                {"id": 1, "height": " 178"},
                {"id": None},
                5,
                {"id": 1},
            ],
            "players/player_2.json": '{\n  "known_as": "Zoë",\n  "id": 2\n}\n',
            "players/cut_off.json": '[{"id": 3}, {"id": 3, "kno',
            "players/empty.json": "",
            "players/player_4.json.tmp": {"id": 4},
        },
    )
    actual = collect_sorted_rows(
        landing.scan_players(spark, landing_dir),
        "id",
        "record_no",
        "height",
        "known_as",
    )
    assert actual == [(1, 1, " 178", None), (1, 4, None, None), (2, 1, None, "Zoë")]


def test_scan_returns_no_rows_for_missing_or_empty_folders(spark, tmp_path):
    (tmp_path / "matches").mkdir()
    assert landing.scan_matches(spark, str(tmp_path)).collect() == []
    assert landing.scan_teams(spark, str(tmp_path)).collect() == []


def test_file_id_uses_version_and_falls_back_to_modification_time(spark, tmp_path):
    write_files(
        tmp_path, {"teams/team_1.v31.json": {"id": 1}, "teams/team_2.json": {"id": 2}}
    )
    os.utime(tmp_path / "teams/team_2.json", (1_000, 1_000))
    teams_df = landing.scan_teams(spark, str(tmp_path))
    assert collect_sorted_rows(teams_df, "id", "file_id") == [(1, 31), (2, 10**9)]


def test_pack_files_preserves_content_and_prevents_path_traversal(
    spark, make_feed, tmp_path
):
    landed_files = [
        make_landed_file("teams/team_1.json", '{"name": "Ж"}\r\n', file_id=1),
        make_landed_file("teams/team_1.json", None, file_id=2),
        make_landed_file("teams/.. .json", "[]", file_id=3),
        make_landed_file("teams/../../escape.json", "[]", file_id=4),
    ]
    landing_dir = tmp_path / "a b" / "landé"
    files_df = make_feed(landed_files=landed_files).table("landed_files")
    landing.pack_files(files_df, str(landing_dir), ["teams", "players"])
    assert {p.parent for p in tmp_path.rglob("*") if p.is_file()} == {
        landing_dir / "teams/packed"
    }
    actual_df = landing.read_files(spark, str(landing_dir), "teams")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        files_df.filter("file_id < 4")
    )


def test_packed_files_are_written_per_partition_and_read_with_unpacked_files(
    spark, make_feed, tmp_path
):
    landed_files = [
        make_landed_file(f"teams/team_{n}.json", json.dumps({"id": n}))
        for n in range(500)
    ]
    files_df = make_feed(landed_files=landed_files).table("landed_files").repartition(4)
    landing.pack_files(
        files_df, write_files(tmp_path, {"teams/new.json": {"id": 500}}), ["teams"]
    )
    assert len(list_data_files(tmp_path)) == 4
    assert collect_sorted_rows(landing.scan_teams(spark, str(tmp_path)), "id") == [
        (n,) for n in range(501)
    ]


def test_numeric_measurements_are_unaffected_by_type_mismatch_in_another_field(
    spark, tmp_path
):
    ages = {"players/clean.json": 20, "players/mistyped.json": "twenty"}
    files = {
        path: {"id": 1, "weight": 70.0, "height": 1.8, "age": ages[path]}
        for path in ages
    }
    players_df = landing.scan_players(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(players_df, "age", "weight", "height") == [
        (None, "70.0", "1.8"),
        (20, "70.0", "1.8"),
    ]


def test_read_key_lists_drops_invalid_and_duplicate_ids(spark, tmp_path):
    write_files(tmp_path, {"teams/a.csv": "teamID\r\n7\r\n 8 \r\n\r\n-1\r\n"})
    write_files(tmp_path, {"teams/b.csv": "teamID\n7\nn/a\n9?\n"})
    assert collect_sorted_rows(read_key_lists(spark, str(tmp_path))) == [
        ("team", 7),
        ("team", 8),
    ]


@pytest.mark.parametrize("packed", [True, False])
def test_missing_dimension_documents_are_backfilled_idempotently(
    spark, make_feed, tmp_path, packed
):
    profile = [{"id": 11, "known_as": "Zoë", "odds": {"x": [1, None]}}, {"id": 11}]
    feed = make_feed(
        match_docs=[match(1, [goal(10, assist=11), goal(12)])],
        team_docs=[team(1)],
        player_seasons=[season(10)],
        api_responses=[
            response("player", {"id": 11, "known_as": "Old"}, "11"),
            response("player", profile, "11"),
            response("player", [], "11"),
            response("team", {"id": 2, "name": "Upland"}, "2"),
            response("team", {"id": 3}, "3"),
        ],
    )
    quality.missing_dimension_keys(spark, feed.data_dir, str(tmp_path))
    landing_dir = tmp_path / "landing"
    key_lists_dir = tmp_path / "key_lists"
    for _ in range(2):
        report_df = plans.fetch_listed_documents(
            spark, feed.data_dir, str(landing_dir), str(key_lists_dir), packed
        )

    assert collect_sorted_rows(report_df, "kind", "id", "records", "name") == [
        ("player", 11, 2, "Zoë"),
        ("player", 12, 0, None),
        ("team", 2, 1, "Upland"),
    ]
    assert {path.read_text().split()[0] for path in list_data_files(key_lists_dir)} == {
        "teamID",
        "player_id",
    }
    rows_per_kind = [
        landing.read_files(spark, str(landing_dir), kind).collect()
        for kind in ("players", "teams")
    ]
    assert [
        (row.path, json.loads(row.content)) for rows in rows_per_kind for row in rows
    ] == [
        ("players/player_11.json", profile),
        ("teams/team_2.json", {"id": 2, "name": "Upland"}),
    ]
    assert (landing_dir / "teams/team_2.json").exists() != packed


def test_league_export_round_trips_special_characters(spark, make_feed, tmp_path):
    names = ['a,"b"', '"', '""', " a ", " ", "\\", '\\"', "#x", "Ж😀"]
    names += ["a\nb", "a\r\nb", "\r", "\t", "a\0b"]
    leagues = [
        {
            "record_id": n,
            "name": name,
            "league_name": name,
            "country": "",
            "season": [{"id": n}],
        }
        for n, name in enumerate(names)
    ]
    for league_docs in (leagues[:2], [*leagues, {"record_id": -1, "season": [None]}]):
        feed = make_feed(league_docs=league_docs)
        exported_df = plans.export_league_seasons(spark, feed.data_dir, str(tmp_path))
    assert collect_sorted_rows(exported_df) == [
        (None,) * 5,
        *[(n, None, s, None, s) for n, s in enumerate(names)],
    ]


def test_league_seasons_preserves_arbitrary_season_fields(spark):
    schema = """record_id long, name string, country string, league_name string,
        season array<struct<name: string, teams: int>>"""
    leagues_df = create_df(
        spark, schema, [(1, "League", None, "L", [{"name": "Season", "teams": 20}])]
    )
    assert collect_sorted_rows(league_seasons(leagues_df), "teams", "name") == [
        (20, "League")
    ]


def reference_unwrapped_rows(data_dir: str) -> list[tuple]:
    def get_int_field(obj, key):
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if type(value) is int else None

    expected = []
    responses = run_in_duckdb(
        "SELECT response_id, endpoint, body FROM api_responses", data_dir
    )
    for response_id, endpoint, body in collect_sorted_rows(responses):
        try:
            envelope = json.loads(body)
            data, pager = envelope["data"], envelope.get("pager")
        except (TypeError, ValueError, KeyError):
            continue
        records = (
            data if isinstance(data, list) else [data] if isinstance(data, dict) else []
        )
        pagination = get_int_field(pager, "current_page"), get_int_field(
            pager, "max_page"
        )
        expected += [
            (
                response_id,
                record_no,
                endpoint,
                *pagination,
                get_int_field(record, "id"),
                record,
            )
            for record_no, record in enumerate(records, start=1)
        ]
    return expected


@pytest.mark.parametrize("feed", ["sample_dir", "awkward_dir"])
def test_unwrapped_records_match_response_payloads(spark, request, tmp_path, feed):
    data_dir = request.getfixturevalue(feed)
    actual = collect_sorted_rows(plans.unwrap_responses(spark, data_dir, str(tmp_path)))
    assert [
        (*row[:-1], json.loads(row[-1])) for row in actual
    ] == reference_unwrapped_rows(data_dir)
    assert {path.parent.name for path in list_data_files(tmp_path)} == {
        f"source={r[2]}" for r in actual
    }


def test_unloadable_files_are_quarantined_with_their_content(
    spark, make_feed, tmp_path
):
    contents = {"a": '{"id": 1}', "b": " \n", "c": "<html>", "d": "[]"}
    files = [
        make_landed_file(f"teams/{name}.json", text) for name, text in contents.items()
    ]
    feed = make_feed(landed_files=[*files, make_landed_file("teams/e.json.tmp", "{")])
    quality.validate_landed_files(spark, feed.data_dir, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "path", "content", "verdict"
    ) == [
        ("teams/b.json", " \n", "empty"),
        ("teams/c.json", "<html>", "malformed"),
        ("teams/d.json", "[]", "no_records"),
    ]


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_get_shared_root_raises_on_cluster_without_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(mock_spark)
