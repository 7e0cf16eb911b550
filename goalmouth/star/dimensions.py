"""Builders for the four star schema dimensions and the list of league seasons.

Sentinel values for unknowns (attendance -1, height 0) are stored as received from the feed; reports
filter them out where needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import kickoff
from goalmouth.functions.text import parse_int
from goalmouth.operators.versions import first_per_key, latest_first_order
from goalmouth.schemas import STAR_TABLE_SCHEMAS, STORED_TABLE_SCHEMAS

LATEST_SEASON_FIRST = ("last_match_timestamp DESC", "competition_id DESC")


def dim_matches(matches: DataFrame) -> DataFrame:
    """Build the ``matches`` dimension from match records, including lineage columns."""
    return matches.selectExpr(*STORED_TABLE_SCHEMAS["matches"].names)


def dim_time(matches: DataFrame) -> DataFrame:
    """Build one calendar row per distinct kickoff, with its earliest daily batch date, if any."""
    first_batch_date = F.expr(
        "min(batch_date) FILTER (WHERE record_id IS NULL) AS batch_date"
    )
    kickoffs = matches.filter("date_unix IS NOT NULL").groupBy("date_unix")
    return kickoffs.agg(first_batch_date).withColumns(
        {
            "ko_ts": kickoff.kickoff_timestamp(),
            "hour": kickoff.kickoff_hour(),
            "day": kickoff.kickoff_day(),
            "week": kickoff.kickoff_week(),
            "month": kickoff.kickoff_month(),
            "year": kickoff.kickoff_year(),
            "weekday": kickoff.kickoff_weekday(),
        }
    )


def dim_teams(team_docs: DataFrame) -> DataFrame:
    """Build the ``teams`` dimension from the latest download of each team."""
    latest = first_per_key(
        team_docs.filter("id IS NOT NULL"), ["id"], latest_first_order(team_docs)
    )
    return as_teams(latest).select(*STAR_TABLE_SCHEMAS["teams"].names)


def as_teams(team_docs: DataFrame) -> DataFrame:
    """Map team documents to the column names and types of the ``teams`` table."""
    return team_docs.withColumns(
        {"team_id": F.col("id"), "founded": parse_int("founded")}
    )


def get_latest_seasons(player_seasons: DataFrame) -> DataFrame:
    """Return the season of each player's latest match, which has their current club and age."""
    valid = player_seasons.filter("id IS NOT NULL")
    return first_per_key(
        valid, ["id"], [*LATEST_SEASON_FIRST, *latest_first_order(player_seasons)]
    )


def dim_players(player_seasons: DataFrame) -> DataFrame:
    """Build the ``players`` dimension from the latest season of each player."""
    return as_players(get_latest_seasons(player_seasons)).select(
        *STAR_TABLE_SCHEMAS["players"].names
    )


def as_players(player_seasons: DataFrame) -> DataFrame:
    """Map player seasons to the column names and types of the ``players`` table."""
    measurements = {name: parse_int(name) for name in ("height", "weight")}
    return player_seasons.withColumns({"player_id": F.col("id"), **measurements})


def explode_seasons(leagues: DataFrame) -> DataFrame:
    """Explode leagues into one row per season, with its 1-based position in ``record_no``.

    Accepts any season schema. League columns, such as country, override same-named season fields.
    """
    league_cols = [name for name in leagues.columns if name != "season"]
    season_fields = [
        f
        for f in leagues.schema["season"].dataType.elementType.names
        if f not in league_cols
    ]
    return leagues.select(
        *league_cols, F.posexplode("season").alias("index", "season")
    ).select(
        *[F.col("season")[field].alias(field) for field in season_fields],
        *league_cols,
        (F.col("index") + 1).alias("record_no"),
    )


def league_seasons(league_docs: DataFrame) -> DataFrame:
    """Deduplicate league downloads by ``record_id`` and explode their seasons."""
    return explode_seasons(first_per_key(league_docs, ["record_id"], ["record_id"]))
