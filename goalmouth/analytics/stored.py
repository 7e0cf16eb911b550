"""Reports that read only the stored star schema, optionally filtered to a range of months."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.analytics import (
    fixtures,
    match_flow,
    scorers,
    scouting,
    summaries,
    teams,
)
from goalmouth.schemas import STAR_TABLE_SCHEMAS
from goalmouth.star.store import (
    MONTH_COLUMN,
    MONTHLY_TABLES,
    UNDATED_PARTITION,
    StarStore,
)

# Maps each report name to its function and input tables.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    report.__name__: (report, tables)
    for report, *tables in [
        (fixtures.match_details, "matches", "time"),
        (fixtures.high_scoring_matches, "matches"),
        (scorers.top_scorers, "goals", "players"),
        (scorers.goal_involvement, "goals", "players"),
        (scorers.competition_top_scorers, "goals", "players"),
        (scorers.player_goal_kinds, "goals"),
        (scorers.assist_partnerships, "goals"),
        (scorers.team_goal_share, "goals"),
        (scorers.hat_tricks, "goals"),
        (scorers.player_form, "goals"),
        (scouting.squad_profile, "players", "teams"),
        (teams.team_performance, "matches", "teams"),
        (teams.team_months, "matches", "goals", "teams", "players"),
        (teams.league_table, "matches"),
        (teams.team_form, "matches"),
        (teams.team_streaks, "matches"),
        (teams.head_to_head, "matches"),
        (teams.xg_expected_points, "matches"),
        (match_flow.running_score, "goals"),
        (match_flow.goal_timing_profile, "goals"),
        (summaries.goals_by_nationality_position, "goals", "players"),
        (summaries.kickoff_slot_profile, "matches"),
        (summaries.stadium_attendance, "matches"),
    ]
}


def stored_report(
    store: StarStore,
    name: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Run one of the ``REPORTS`` over an inclusive range of ``YYYY-MM`` kickoff months.

    Both bounds are optional. Partitions outside the range are pruned, and matches without a
    kickoff time are included only when neither bound is set.
    """

    def read_table(table: str) -> DataFrame:
        df = store.read_stored(table)
        if table in MONTHLY_TABLES and first_month:
            df = df.filter(
                (F.col(MONTH_COLUMN) >= first_month)
                & (F.col(MONTH_COLUMN) != UNDATED_PARTITION)
            )
        if table in MONTHLY_TABLES and last_month:
            df = df.filter(
                (F.col(MONTH_COLUMN) <= last_month)
                & (F.col(MONTH_COLUMN) != UNDATED_PARTITION)
            )
        return df.select(*STAR_TABLE_SCHEMAS[table].names)

    report, tables = REPORTS[name]
    return report(*map(read_table, tables))
