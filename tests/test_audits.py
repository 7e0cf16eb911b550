"""Tests for the data quality audits and fact_starts, using small hand-checked datasets."""

import json

from goalmouth.plans.queries import fact_starts
from goalmouth.quality import queries as audits
from tests.compare import collect_sorted_rows
from tests.feeds import (
    day,
    make_detail_response,
    document,
    to_epoch_seconds,
    goal,
    parse_utc_datetime,
    make_landed_file,
    make_listing_response,
    match,
    response,
    season,
    team,
)


def test_counts_orphan_keys_per_foreign_key(spark, make_feed):
    feed = make_feed(
        match_docs=[
            match(1, [goal(10, assist=11), goal(12), goal(12)]),
            match(2, kickoff=None),
        ],
        team_docs=[team(1)],
        player_seasons=[season(10, club_team_id=9)],
    )
    assert collect_sorted_rows(audits.star_integrity(spark, feed.data_dir)) == [
        ("goals", "assist_player_id", "players", 1, 1, 1),
        ("goals", "awayid", "teams", 3, 3, 1),
        ("goals", "date_unix", "time", 3, 0, 0),
        ("goals", "homeid", "teams", 3, 0, 0),
        ("goals", "match_id", "matches", 3, 0, 0),
        ("goals", "player_id", "players", 3, 2, 1),
        ("matches", "awayid", "teams", 2, 2, 1),
        ("matches", "date_unix", "time", 1, 0, 0),
        ("matches", "homeid", "teams", 2, 0, 0),
        ("players", "club_team_id", "teams", 1, 1, 1),
    ]


def test_incomplete_listings_reports_first_missing_page(spark, make_feed):
    feed = make_feed(
        api_responses=[
            *[make_listing_response(1, page=page, max_page=3) for page in (1, 3)],
            make_listing_response(batch_date=day(1), body=None),
            make_listing_response(batch_date=day(2), body=None),
            make_listing_response(1, batch_date=day(2)),
        ]
    )
    assert collect_sorted_rows(audits.incomplete_listings(spark, feed.data_dir)) == [
        (day(0), "todays-matches", None, 3, 2, 2),
        (day(1), "todays-matches", None, None, 0, 1),
    ]


def test_league_listing_gaps_reports_missing_and_mismatched_documents(spark, make_feed):
    listed_docs = [document(row) for row in (match(1), match(2, [goal(10)]), match(3))]
    feed = make_feed(
        match_docs=[match(1), match(2), match(4)],
        api_responses=[response("league-matches", listed_docs, "1625")],
    )
    assert collect_sorted_rows(audits.league_listing_gaps(spark, feed.data_dir)) == [
        (1625, 2, "Harbour Town vs Upland Rovers", "differs"),
        (1625, 3, "Harbour Town vs Upland Rovers", "missing"),
    ]


def test_league_list_coverage_counts_matches_per_listed_season(spark, make_feed):
    def make_league_response(name: str, *season_ids: int) -> dict:
        seasons = [{"id": season_id, "year": 2022} for season_id in season_ids]
        return response(
            "league-list", [{"league_name": name, "country": "X", "season": seasons}]
        )

    feed = make_feed(
        match_docs=[
            match(1),
            match(2, kickoff="2022-03-01 12:00"),
            match(3, competition_id=8),
        ],
        api_responses=[
            make_league_response("Old name", 1625, 7),
            make_league_response("New name", 1625),
        ],
    )
    assert collect_sorted_rows(audits.league_list_coverage(spark, feed.data_dir)) == [
        (7, "Old name", "X", 2022, 0, None),
        (1625, "New name", "X", 2022, 2, to_epoch_seconds("2022-03-01 12:00")),
    ]


def test_late_correction_appears_in_revision_freshness_and_score_audits(
    spark, make_feed
):
    late_arrival_ts = parse_utc_datetime("2022-02-06 07:00:30")
    feed = make_feed(
        match_docs=[
            match(1, [goal(10)], status="suspended", record_id=1),
            match(1, [goal(10)], status="suspended", record_id=2**40),
            match(
                1,
                [goal(11)],
                record_id=2**50,
                landed_at=late_arrival_ts,
                totalgoalcount=3,
            ),
            match(2),
        ]
    )
    revisions_df = audits.match_revisions(spark, feed.data_dir)
    assert collect_sorted_rows(revisions_df) == [
        (1, 2**50, 2**40, day(0), True, False, False, True)
    ]
    assert collect_sorted_rows(audits.batch_freshness(spark, feed.data_dir)) == [
        (day(0), 2, 1, 1, 30)
    ]
    assert collect_sorted_rows(audits.score_reconciliation(spark, feed.data_dir)) == [
        (1, "total", 1625, 3, 1)
    ]


def test_unfetched_matches_tracks_recovery_by_later_run(spark, make_feed):
    detail_responses = [
        make_detail_response(match(1)),
        make_detail_response(match(2), body=None),
        make_detail_response(match(2), batch_date=day(2)),
    ]
    feed = make_feed(api_responses=[make_listing_response(1, 2, 3), *detail_responses])
    assert collect_sorted_rows(audits.unfetched_matches(spark, feed.data_dir)) == [
        (day(0), 2, 1, day(2), False),
        (day(0), 3, 0, None, True),
    ]


def test_finds_duplicate_player_names_and_missing_dimension_keys(spark, make_feed):
    feed = make_feed(
        match_docs=[match(1, [goal(11), goal(11, assist=12), goal(12)], kickoff=None)],
        player_seasons=[season(10, "Ash"), season(11, "Ash"), season(13, "Birch")],
        team_docs=[team(1)],
    )
    assert collect_sorted_rows(audits.namesake_players(spark, feed.data_dir)) == [
        ("Ash", 2, 1, 2, 11, 2)
    ]
    missing_keys_df = audits.missing_dimension_keys(spark, feed.data_dir)
    assert collect_sorted_rows(missing_keys_df) == [
        ("player", 12, 2, None),
        ("team", 2, 1, None),
    ]


def test_fact_starts_deduplicates_starters_and_counts_goals_and_assists_per_side(
    spark, make_feed
):
    def make_match_file(*goals: dict, match_id: int = 1, **lineups) -> dict:
        content = document(match(match_id, goals, lineups=lineups))
        return make_landed_file(f"matches/match_{match_id}.json", json.dumps(content))

    player_shirts = [(10, 9), (11, "4"), (10, 7)]
    starters = [
        {"player_id": player, "shirt_number": shirt} for player, shirt in player_shirts
    ]
    files = [
        make_match_file(match_id=2, team_a=starters),
        make_match_file(match_id=2),
        make_match_file(
            *[goal(10, assist=11)] * 2,
            goal(10, extra="(OG)"),
            goal(99),
            team_a=[*starters, {"player_id": -1}, {"player_id": "12"}, None, 13],
            team_b=[{"player_id": 10}],
        ),
    ]
    starts_df = fact_starts(spark, make_feed(landed_files=files).data_dir)
    assert collect_sorted_rows(starts_df.drop("competition_id", "date_unix")) == [
        (1, "away", 10, 2, None, 0, 0),
        (1, "home", 10, 1, 9, 2, 0),
        (1, "home", 11, 1, None, 0, 2),
    ]
