"""Test report logic on datasets small enough to verify by hand."""

from datetime import date

import pytest

from goalmouth.analytics import queries as reports
from goalmouth.analytics import scorers, teams
from goalmouth.analytics.stored import stored_report
from goalmouth.plans.load import rebuild
from tests.compare import collect_sorted_rows
from tests.feeds import to_epoch_seconds, goal, match, season, team


@pytest.fixture(scope="module")
def feed(make_feed):
    """Build a feed where team 1 wins 3-1 from 0-1, draws 1-1 after leading, and has a match suspended."""
    comeback_goals = [
        goal(10, "90+2", assist=11),
        goal(10, "50"),
        goal(11, "60", assist=10),
    ]
    return make_feed(
        match_docs=[
            match(1, [goal(99)], kickoff="2022-02-06 12:00", competition_id=7),
            match(1, comeback_goals, [goal(20, "5")], "2022-02-01 15:00"),
            match(
                2, [goal(20, "30", extra="(OG)")], [goal(21, "80")], "2022-02-06 00:00"
            ),
            match(3, kickoff="2022-02-07 00:00", status="suspended", competition_id=7),
        ],
        player_seasons=[season(10, "Ash"), season(11, "Ash"), season(21, "Birch")],
    )


def test_top_scorers_groups_by_name_and_drops_unknown_players(spark, feed):
    assert reports.top_scorers(spark, feed.data_dir).collect() == [
        (3, "Ash"),
        (1, "Birch"),
    ]
    assert reports.top_scorers(spark, feed.data_dir, k=1).collect() == [(3, "Ash")]


def test_goal_involvement_groups_by_id_and_keeps_unknown_players(spark, feed):
    assert collect_sorted_rows(reports.goal_involvement(spark, feed.data_dir)) == [
        (10, "Ash", 2, 1, 3, 1),
        (11, "Ash", 1, 1, 2, 2),
        (20, None, 2, 0, 2, 2),
        (21, "Birch", 1, 0, 1, 4),
    ]


def test_filters_apply_to_latest_match_version(spark, feed):
    matches_df = reports.matches_on_day(spark, feed.data_dir, date(2022, 2, 6))
    assert collect_sorted_rows(matches_df, "match_id") == [(2,)]
    assert collect_sorted_rows(
        reports.competition_fixtures(spark, feed.data_dir, 7), "match_id"
    ) == [(3,)]


def test_league_table_excludes_suspended_matches(spark, feed):
    assert collect_sorted_rows(reports.league_table(spark, feed.data_dir)) == [
        (1625, 1, 2, 1, 1, 0, 4, 2, 4, 1),
        (1625, 2, 2, 0, 1, 1, 2, 4, 1, 2),
    ]


def test_comebacks_and_lost_leads(spark, feed):
    assert collect_sorted_rows(reports.comeback_record(spark, feed.data_dir)) == [
        (1, 2, 1, 1, 0, 2, 1),
        (2, 2, 2, 0, 1, 1, 1),
    ]


def test_winning_goal_is_first_to_exceed_losing_score(spark, feed):
    assert collect_sorted_rows(reports.match_winning_scorers(spark, feed.data_dir)) == [
        (11, 1, 0)
    ]


def test_points_won_equals_points_lost_without_players_goals(spark, feed):
    result_df = reports.points_won_by_scorers(spark, feed.data_dir)
    assert collect_sorted_rows(result_df, "player_id", "points_won") == [
        (10, 2),
        (11, 0),
        (20, 0),
        (21, 1),
    ]


def test_first_goal_impact_counts_outcomes_by_side_scoring_first(spark, feed):
    assert collect_sorted_rows(reports.first_goal_impact(spark, feed.data_dir)) == [
        (1625, "away", 1, 0, 0, 1, 5.0),
        (1625, "home", 1, 0, 1, 0, 30.0),
    ]


def test_running_score_classifies_goals_by_effect_on_lead(spark, feed):
    assert collect_sorted_rows(reports.running_score(spark, feed.data_dir)) == [
        (1, 1, "away", 20, 0, 1, "opener"),
        (1, 2, "home", 10, 1, 1, "equaliser"),
        (1, 3, "home", 11, 2, 1, "go_ahead"),
        (1, 4, "home", 10, 3, 1, "extends"),
        (2, 1, "home", 20, 1, 0, "opener"),
        (2, 2, "away", 21, 1, 1, "equaliser"),
    ]


def test_own_goals_count_in_team_total_but_not_player_share(spark, feed):
    assert collect_sorted_rows(reports.team_goal_share(spark, feed.data_dir)) == [
        (1625, 1, 10, 3, 4, 0.75),
        (1625, 1, 11, 2, 4, 0.5),
        (1625, 2, 20, 1, 2, 0.5),
        (1625, 2, 21, 1, 2, 0.5),
    ]


def test_head_to_head_streaks_and_team_form(spark, feed):
    assert collect_sorted_rows(reports.head_to_head(spark, feed.data_dir)) == [
        (1, 2, 2, 1, 1, 0, 4, 2, 2)
    ]
    assert collect_sorted_rows(reports.team_streaks(spark, feed.data_dir)) == [
        (1, 1, 2, 2, 2),
        (2, 0, 1, 2, 1),
    ]
    form_df = reports.team_form(spark, feed.data_dir).filter("match_id = 2")
    assert collect_sorted_rows(
        form_df, "team_id", "form", "form_points", "rest_days"
    ) == [
        (1, "W", 3, 4),
        (2, "L", 0, 4),
    ]


def test_returning_to_club_counts_as_new_spell_and_transfer(spark, make_feed):
    clubs_by_player = {1: [5, 5, 6, -1, 5, 6], 2: [5, 6]}
    feed = make_feed(
        player_seasons=[
            season(player, club_team_id=club, last_match_timestamp=timestamp)
            for player, clubs in clubs_by_player.items()
            for timestamp, club in enumerate(clubs, start=1)
        ]
    )
    assert collect_sorted_rows(
        reports.player_club_spells(spark, feed.data_dir).filter("player_id = 1")
    ) == [
        (1, 1, 5, 1, 2, 6, 3),
        (1, 2, 6, 3, 3, 5, 5),
        (1, 3, 5, 5, 5, 6, 6),
        (1, 4, 6, 6, 6, None, None),
    ]
    result_df = reports.transfer_flows(spark, feed.data_dir)
    assert collect_sorted_rows(result_df) == [(5, 6, 3, 2, 6), (6, 5, 1, 1, 5)]


def test_team_months_includes_top_player(feed, store):
    assert collect_sorted_rows(stored_report(rebuild(store, feed), "team_months")) == [
        ("2022-02", 1, None, 2, 4, 2, 4, 10, "Ash", 3),
        ("2022-02", 2, None, 2, 2, 4, 1, 20, None, 1),
    ]


def test_month_range_matches_filtered_full_report(awkward_store):
    all_rows = collect_sorted_rows(stored_report(awkward_store, "team_months"))
    month = all_rows[len(all_rows) // 2][0]
    for start, end in [(month, month), (month, None), (None, month)]:
        expected = [row for row in all_rows if (start or "0") <= row[0] <= (end or "9")]
        assert (
            collect_sorted_rows(stored_report(awkward_store, "team_months", start, end))
            == expected
        )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            reports.high_scoring_matches,
            [(1, 1625, 4, "Harbour Town 3-1 Upland Rovers")],
        ),
        (
            reports.assist_partnerships,
            [(10, 11, 1, 1, 2, 1, to_epoch_seconds("2022-02-01 15:00"))],
        ),
        (
            reports.kickoff_slot_profile,
            [(1, 0, 1, 1, 2.0, None), (3, 15, 1, 1, 4.0, None)],
        ),
        (
            reports.league_season_summary,
            [(1625, None, None, None, 2, 2, 1, 1, 0, 1, 3.0)],
        ),
        (
            reports.player_goal_kinds,
            [
                (10, 2, 0, 0, 0, 2, 0, 0.0),
                (11, 1, 0, 0, 0, 1, 0, 0.0),
                (20, 1, 0, 1, 0, 0, 1, 0.0),
                (21, 1, 0, 0, 0, 0, 1, 0.0),
            ],
        ),
        (
            reports.competition_top_scorers,
            [
                (1625, 1, 10, "Ash", 2),
                (1625, 2, 20, None, 2),
                (1625, 3, 11, "Ash", 1),
                (1625, 4, 21, "Birch", 1),
            ],
        ),
        (
            reports.involvement_per_90,
            [
                (10, 1625, None, 900, 2, 1, 0.3),
                (11, 1625, None, 900, 1, 1, 0.2),
                (21, 1625, None, 900, 1, 0, 0.1),
            ],
        ),
        (
            reports.goal_timing_profile,
            [
                (1625, "0-15", 1, 0, 1 / 6),
                (1625, "16-30", 1, 0, 1 / 6),
                (1625, "46-60", 2, 0, 2 / 6),
                (1625, "76-90", 2, 1, 2 / 6),
            ],
        ),
        (
            reports.goals_by_calendar,
            [
                ("day", 2022, 2, 1, 1, 4, 3, 4.0),
                ("day", 2022, 2, 6, 1, 2, 1, 2.0),
                ("month", 2022, 2, None, 2, 6, 4, 3.0),
                ("total", None, None, None, 2, 6, 4, 3.0),
                ("year", 2022, None, None, 2, 6, 4, 3.0),
            ],
        ),
    ],
)
def test_report_returns_expected_rows(spark, feed, report, expected):
    assert collect_sorted_rows(report(spark, feed.data_dir)) == expected


def test_hat_tricks_exclude_own_goals(spark, make_feed):
    hat_trick_goals = [goal(10, "9"), goal(10, "45+2", extra="(PG)"), goal(10, "HT")]
    feed = make_feed(
        match_docs=[
            match(1, [*hat_trick_goals, goal(20, extra="(OG)")], [goal(20)] * 2)
        ]
    )
    result_df = reports.hat_tricks(spark, feed.data_dir).drop("date_unix")
    assert collect_sorted_rows(result_df) == [(1, 10, 3, 1, 9, 45)]


def test_stadium_median_excludes_unknown_attendance(spark, make_feed):
    attendances = [
        ("Quay", 100),
        ("Quay", 400),
        ("Quay", -1),
        ("Quay", 400),
        ("Quay", 50),
        ("Moor", -1),
    ]
    matches = [
        match(n, stadium_name=s, attendance=attendance)
        for n, (s, attendance) in enumerate(attendances)
    ]
    assert collect_sorted_rows(
        reports.stadium_attendance(spark, make_feed(match_docs=matches).data_dir)
    ) == [
        ("Moor", None, 1, 0, None, None, None),
        ("Quay", None, 5, 4, 250.0, 400, 1),
    ]


def test_squad_averages_exclude_unknown_values(spark, make_feed):
    players = [
        season(
            1, club_team_id=1, age=20, height="180", weight="0", nationality="Norland"
        ),
        season(
            2, club_team_id=1, age=0, height=" 190", weight="n/a", nationality="Sudland"
        ),
    ]
    feed = make_feed(player_seasons=players, team_docs=[team(1, country="Norland")])
    result_df = reports.squad_profile(spark, feed.data_dir)
    assert collect_sorted_rows(result_df) == [
        (1, "Harbour Town", 2, 20.0, 185.0, None, 1)
    ]


def test_player_form_window_excludes_goals_exactly_thirty_days_old(spark, make_feed):
    kickoffs = ["2022-01-01 12:00:00", "2022-01-31 11:59:59", "2022-01-31 12:00:00"]
    feed = make_feed(
        match_docs=[match(n, [goal(10)], kickoff=k) for n, k in enumerate(kickoffs)]
    )
    result_df = reports.player_form(spark, feed.data_dir)
    assert collect_sorted_rows(
        result_df, "match_id", "last_30_days", "gap_seconds"
    ) == [
        (0, 1, None),
        (1, 2, 2_591_999),
        (2, 2, 1),
    ]


def test_match_details_preview_returns_first_ten_rows(spark, sample_dir):
    preview = collect_sorted_rows(
        reports.match_details(spark, sample_dir, preview=True)
    )
    assert preview == collect_sorted_rows(reports.match_details(spark, sample_dir))[:10]


def test_reports_match_between_stored_tables_and_feed(feed, store):
    rebuild(store, feed)
    for report, *tables in [
        (scorers.goal_involvement, "goals", "players"),
        (scorers.team_goal_share, "goals"),
        (teams.team_performance, "matches", "teams"),
    ]:
        expected_df = report(*[getattr(feed, table) for table in tables])
        assert collect_sorted_rows(
            report(*map(store.read, tables))
        ) == collect_sorted_rows(expected_df)
