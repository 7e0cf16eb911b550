"""Model tests using held-out accuracy and brute-force reference implementations."""

import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from goalmouth.analytics.scouting import compute_season_totals
from goalmouth.feed import Feed
from goalmouth.models import queries as models
from goalmouth.models.forecast import forecast_involvements
from tests.compare import get_ground_truth, collect_sorted_rows
from tests.feeds import list_data_files, goal, match, season


def read_json_report(folder) -> dict:
    return json.loads("".join(path.read_text() for path in list_data_files(folder)))


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_kmeans(points: np.ndarray, seed: int) -> np.ndarray:
    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, labels = [rng.choice(points)], None
    while len(centroids) < 6:
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    while not np.array_equal(
        labels, labels := squared_distances(centroids).argmin(axis=1)
    ):
        centroids = [
            points[labels == label].mean(axis=0) for label in sorted(set(labels))
        ]
    return labels


def test_elo_updates_use_start_of_month_ratings(spark, make_feed):
    january = [match(n, [goal(10)], kickoff=f"2022-01-{n} 15:00") for n in (10, 20)]
    feed = make_feed(
        match_docs=[*january, match(3, away=[goal(20)], kickoff="2022-03-01 00:00")]
    )
    rating_delta = 20 / (1 + 10 ** (-40 / 400))
    assert collect_sorted_rows(models.team_elo_ratings(spark, feed.data_dir)) == [
        (1, 3, pytest.approx(1520 - rating_delta), 1520.0),
        (2, 3, pytest.approx(1480 + rating_delta), 1500.0),
    ]


def test_attack_and_defence_default_to_average_without_goals(spark, make_feed):
    result_df = models.team_attack_defence(
        spark, make_feed(match_docs=[match(1)]).data_dir
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]


@pytest.mark.parametrize("feed", ["sample_dir", "awkward_dir"])
def test_similar_players_match_brute_force_search(spark, request, feed):
    data_dir = request.getfixturevalue(feed)
    profiles = {
        player: np.array(rates)
        for player, *rates in get_ground_truth("player_profiles", data_dir)
    }
    points = np.array(list(profiles.values()))
    expected_distances = np.sort(
        np.linalg.norm(points[:, None] - points, axis=2), axis=1
    )[:, 1:6].ravel()

    rows = collect_sorted_rows(models.similar_players(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (p, rank) for p in profiles for rank in range(1, 6)
    ]
    assert len(
        {(player, neighbour) for player, _, neighbour, _ in rows if player != neighbour}
    ) == len(rows)
    np.testing.assert_allclose([row[3] for row in rows], expected_distances, atol=1e-12)
    true_distances = [
        np.linalg.norm(profiles[row[0]] - profiles[row[2]]) for row in rows
    ]
    np.testing.assert_allclose(true_distances, expected_distances, atol=1e-12)


@pytest.mark.parametrize("feed", ["sample_dir", "awkward_dir"])
def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(spark, request, feed):
    data_dir = request.getfixturevalue(feed)
    result = (
        models.player_profile_clusters(spark, data_dir).toArrow().sort_by("player_id")
    )
    profiles = get_ground_truth("player_profiles", data_dir)
    assert collect_sorted_rows(result.drop_columns("cluster")) == profiles

    points = np.array([rates for _, *rates in profiles])
    labels = result["cluster"].to_numpy()
    best_inertia = min(
        compute_inertia(points, reference_kmeans(points, seed)) for seed in range(10)
    )
    assert set(labels) == set(range(6))
    assert compute_inertia(points, labels) <= 1.1 * best_inertia


@pytest.mark.parametrize("goals_of_third", [0, 1])
def test_identical_profiles_share_a_cluster(spark, make_feed, goals_of_third):
    seasons = [season(player) for player in (1, 2, 3)]
    feed = make_feed(
        match_docs=[match(1, [goal(3)] * goals_of_third)], player_seasons=seasons
    )
    result_df = models.player_profile_clusters(spark, feed.data_dir)
    assert collect_sorted_rows(result_df, "player_id", "cluster") == [
        (1, 0),
        (2, 0),
        (3, goals_of_third),
    ]


def test_outcome_model_beats_class_prior_baseline_on_held_out_matches(
    spark, sample_dir, tmp_path
):
    outcomes = get_ground_truth("match_outcomes", sample_dir)
    rows = collect_sorted_rows(
        models.match_outcome_model(spark, sample_dir, str(tmp_path))
    )
    assert [row[:2] for row in rows] == [row[:2] for row in outcomes if row[2]]

    probabilities = [
        dict(zip(("home", "draw", "away"), row[2:], strict=True)) for row in rows
    ]
    assert all(
        min(p.values()) > 0 and sum(p.values()) == pytest.approx(1)
        for p in probabilities
    )
    training_labels = [label for _, label, held_out in outcomes if not held_out]
    priors = {
        outcome: training_labels.count(outcome) / len(training_labels)
        for outcome in set(training_labels)
    }
    model_log_loss = -np.mean(
        [np.log(p[row[1]]) for p, row in zip(probabilities, rows, strict=True)]
    )
    baseline_log_loss = -np.mean([np.log(priors[row[1]]) for row in rows])
    assert model_log_loss < 0.94 * baseline_log_loss
    assert read_json_report(tmp_path) == pytest.approx(
        {
            "predictions": len(rows),
            "model_log_loss": model_log_loss,
            "baseline_log_loss": baseline_log_loss,
        }
    )


def test_outcome_model_learns_team_strength_despite_outliers_and_nulls(
    spark, make_feed
):
    rng, matches = np.random.default_rng(1), []
    for n in range(600):
        home, away = (int(team) for team in rng.choice(6, size=2, replace=False))
        goals_by_side = [
            [goal(10)] * rng.poisson(0.5 + team / 2) for team in (home, away)
        ]
        kickoff = str(date(2021, 1, 1) + timedelta(days=n))
        matches.append(match(n, *goals_by_side, kickoff, homeid=home, awayid=away))
    edge_cases = [
        match(700, homeid=99, awayid=98, team_a_xg=1e300, team_b_xg=0.1),
        match(701, kickoff="2021-06-01", homegoalcount=10**9),
        match(702, kickoff=None),
        match(703, homeid=None),
    ]
    rows = collect_sorted_rows(
        models.match_outcome_model(
            spark, make_feed(match_docs=matches + edge_cases).data_dir
        )
    )
    assert [row[0] for row in rows] == [*range(365, 600), 700]
    true_class_probabilities = [
        row[2 + ("home", "draw", "away").index(row[1])] for row in rows
    ]
    assert -np.mean(np.log(true_class_probabilities)) < 0.9 * np.log(3)


def test_outcome_model_has_no_target_leakage(spark, make_feed):
    history = [
        match(n, [goal(10)] * (n % 3), kickoff=f"2021-12-{n} 15:00")
        for n in range(10, 20)
    ]
    simultaneous_matches = [
        match(1, [goal(10)] * 5, team_a_xg=4.0, team_b_xg=0.1),
        match(2, away=[goal(20)] * 5, team_a_xg=0.1, team_b_xg=4.0),
    ]
    feed = make_feed(match_docs=history + simultaneous_matches)
    home_win, away_win = collect_sorted_rows(
        models.match_outcome_model(spark, feed.data_dir)
    )
    assert (home_win[1], away_win[1]) == ("home", "away")
    assert home_win[2:] == away_win[2:] and min(home_win[2:]) > 0


def test_outcome_probabilities_are_uniform_without_training_data(spark, awkward_dir):
    rows = collect_sorted_rows(
        models.match_outcome_model(spark, awkward_dir, predict_from=date(2000, 1, 1))
    )
    assert rows and all(
        row[2:] == pytest.approx([1 / 3] * 3, abs=1e-12) for row in rows
    )


def test_forecast_beats_global_rate_baseline_on_held_out_season(
    spark, sample_dir, tmp_path
):
    seasons = get_ground_truth("season_involvements", sample_dir)
    rows = collect_sorted_rows(
        models.involvement_forecast(spark, sample_dir, str(tmp_path))
    )
    assert [row[:4] for row in rows] == [row[:4] for row in seasons if row[4]]

    training_minutes, training_involvements = np.sum(
        [row[2:4] for row in seasons if not row[4]], axis=0
    )
    minutes, actual, predicted = np.array([row[2:] for row in rows]).T
    model_mse = np.mean((predicted - actual) ** 2)
    baseline_mse = np.mean(
        (minutes * training_involvements / training_minutes - actual) ** 2
    )
    assert predicted.min() >= 0 and model_mse < 0.55 * baseline_mse
    metrics = {"model_squared_error": model_mse, "baseline_squared_error": baseline_mse}
    assert read_json_report(tmp_path) == pytest.approx(
        {"predictions": len(rows), **metrics}
    )


def test_forecast_has_no_target_leakage(spark, awkward_dir):
    feed = Feed(spark, awkward_dir)
    seasons_df = compute_season_totals(feed.goals, feed.table("player_seasons"))
    perturbed_target = F.expr("if(season = '2021/2022', 99, involvements)")

    def predict(df) -> list[float]:
        return [row[4] for row in collect_sorted_rows(forecast_involvements(df))]

    expected = predict(seasons_df)
    assert expected and np.isfinite(expected).all()
    assert predict(
        seasons_df.withColumn("involvements", perturbed_target)
    ) == pytest.approx(expected)


def test_forecast_trains_on_all_involvements_of_high_scoring_player(spark, make_feed):
    goal_counts = {1: 3_000, **dict.fromkeys(range(2, 50), 4)}
    training_seasons = [
        season(player, season="2020/2021", competition_id=7) for player in goal_counts
    ]
    feed = make_feed(
        match_docs=[
            match(p, [goal(p)] * n, competition_id=7) for p, n in goal_counts.items()
        ],
        player_seasons=[*training_seasons, season(1), season(2)],
    )
    rows = collect_sorted_rows(
        models.involvement_forecast(spark, feed.data_dir), "player_id", "predicted"
    )
    assert dict(rows) == pytest.approx({1: 3_000, 2: 4}, rel=0.01)


def test_forecast_uses_position_and_player_history_and_handles_missing_data(
    spark, make_feed
):
    training_players = {
        1: ("Forward", 30),
        2: ("Forward", 10),
        3: ("Defender", 1),
        4: (None, 0),
    }
    held_out_players = {
        1: "Forward",
        2: "Forward",
        5: "Forward",
        3: "Defender",
        6: None,
    }
    feed = make_feed(
        match_docs=[
            match(p, [goal(p)] * n, competition_id=7)
            for p, (_, n) in training_players.items()
        ],
        player_seasons=[
            *[
                season(player, position=position, season="2020/2021", competition_id=7)
                for player, (position, _) in training_players.items()
            ],
            *[
                season(player, position=position)
                for player, position in held_out_players.items()
            ],
            season(7, season=None),
            season(8, minutes_played_overall=0),
        ],
    )
    result_df = models.involvement_forecast(spark, feed.data_dir)
    predicted = dict(collect_sorted_rows(result_df, "player_id", "predicted"))
    assert set(predicted) == set(held_out_players)
    assert 30 > predicted[1] > predicted[5] > predicted[2] > 10 > predicted[3] > 0
    assert predicted[6] == pytest.approx(41 / 4)
