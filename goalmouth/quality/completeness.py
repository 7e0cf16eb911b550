"""Completeness checks on the feed: missing documents, missing values and late results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.functions.goals import is_known_id
from goalmouth.functions.kickoff import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_day,
    kickoff_date,
)
from goalmouth.functions.text import fixture_label, parse_canonical_id
from goalmouth.operators.versions import first_per_key
from goalmouth.schemas import MATCH_DOCUMENT_SCHEMA
from goalmouth.sources.responses import (
    LEAGUE_MATCHES,
    MATCH,
    PAGED_ENDPOINTS,
    documents,
    extract_leagues,
    extract_match_occurrences,
    parse_envelopes,
)
from goalmouth.star.dimensions import explode_seasons
from goalmouth.star.matches import COMPLETE, get_current_matches

DEADLINE_HOUR = 7

# Sentinel values the feed uses for "unknown" in each analytic column.
PLACEHOLDERS = {
    "matches": {
        "attendance": -1,
        "team_a_xg": 0.0,
        "team_b_xg": 0.0,
        "stadium_name": "",
        "stadium_location": "",
    },
    "goals": {"player_id": -1, "assist_player_id": -1, "time": ""},
    "players": {
        "age": 0,
        "club_team_id": -1,
        "height": "0",
        "weight": "0",
        "position": "",
    },
}


def find_missing_dimension_keys(
    matches: DataFrame, team_docs: DataFrame, player_seasons: DataFrame
) -> DataFrame:
    """Return the teams and players that are referenced by match records but have no document."""
    referenced_keys = (
        matches.selectExpr(
            "date_unix",
            "posexplode(concat(array(homeid, awayid), goal_scorers, goal_assisters)) AS (slot, id)",
        )
        .filter(is_known_id("id"))
        .groupBy(F.expr("if(slot < 2, 'team', 'player') AS kind"), "id")
        .agg(F.count("*").alias("mentions"), F.max("date_unix").alias("last_kickoff"))
    )
    dimension_keys = team_docs.selectExpr("'team' AS kind", "id").unionByName(
        player_seasons.selectExpr("'player' AS kind", "id")
    )
    return referenced_keys.join(dimension_keys.distinct(), ["kind", "id"], "left_anti")


def find_unfetched_matches(responses: DataFrame) -> DataFrame:
    """Return matches a daily run listed but didn't fetch, and whether another run fetched them."""
    requests = responses.filter(F.col("endpoint") == MATCH).select(
        "batch_date",
        parse_canonical_id("request_key").alias("match_id"),
        F.lit(True).alias("asked"),
    )
    daily_status = (
        extract_match_occurrences(responses)
        .unionByName(requests.filter("match_id IS NOT NULL"), allowMissingColumns=True)
        .groupBy("batch_date", "match_id")
        .agg(
            F.expr("count_if(listed) > 0 AS listed"),
            F.expr("max(if(NOT listed, batch_date, NULL)) AS fetched_on"),
            F.count("asked").alias("attempts"),
        )
    )
    # After the aggregation, each match has at most one row per day.
    match_window = Window.partitionBy("match_id")
    later_days_window = match_window.orderBy(F.desc("batch_date"))
    return (
        daily_status.withColumn(
            "recovered_on", F.min("fetched_on").over(later_days_window)
        )
        .withColumn("never_fetched", F.count("fetched_on").over(match_window) == 0)
        .filter("listed AND fetched_on IS NULL")
        .select("batch_date", "match_id", "attempts", "recovered_on", "never_fetched")
    )


def find_incomplete_listings(responses: DataFrame) -> DataFrame:
    """Return each run's listings with missing pages. Matches on those pages are never requested.

    If no page was received, the total in ``pages`` is unknown.
    """
    listing_keys = ["batch_date", "endpoint", "request_key"]
    pages = (
        parse_envelopes(responses, *PAGED_ENDPOINTS)
        .groupBy(*listing_keys, "page")
        .agg(F.max("max_page").alias("pages"), F.bool_or("succeeded").alias("received"))
    )
    cumulative_received = F.count_if("received").over(
        Window.partitionBy(*listing_keys).orderBy("page")
    )
    return (
        pages.withColumn("unbroken", cumulative_received == F.col("page"))
        .groupBy(*listing_keys)
        .agg(
            F.max("pages").alias("pages"),
            F.count_if("received").alias("received"),
            (F.count_if("unbroken") + 1).alias("first_missing_page"),
        )
        .filter("first_missing_page <= coalesce(pages, 1)")
    )


def find_league_listing_gaps(responses: DataFrame, matches: DataFrame) -> DataFrame:
    """Return matches in a league's latest listing whose document is ``missing`` or ``differs``."""
    entries = documents(responses, LEAGUE_MATCHES, MATCH_DOCUMENT_SCHEMA)
    match_result = F.struct("status", "date_unix", "homegoalcount", "awaygoalcount")
    existing = matches.select("match_id", match_result.alias("held"))
    gap_type = F.when(F.col("held").isNull(), "missing").when(
        F.col("held") != match_result, "differs"
    )
    return (
        get_current_matches(entries)
        .join(existing, "match_id", "left")
        .select(
            "competition_id",
            "match_id",
            fixture_label().alias("fixture"),
            gap_type.alias("gap"),
        )
        .filter("gap IS NOT NULL")
    )


def compute_league_list_coverage(responses: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the latest listing of each season in the feed, with its count of ingested matches."""
    seasons = explode_seasons(extract_leagues(responses)).filter("id IS NOT NULL")
    order = ["response_id DESC", "league_no DESC", "record_no DESC"]
    match_stats = matches.groupBy("competition_id").agg(
        F.count("*").alias("matches"), F.max("date_unix").alias("last_kickoff")
    )
    return (
        first_per_key(seasons, ["id"], order)
        .selectExpr("id AS competition_id", "league_name", "country", "year")
        .join(match_stats, "competition_id", "left")
        .fillna({"matches": 0})
    )


def profile_placeholders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, placeholders and distinct non-placeholder values in each analytic column."""
    return reduce(
        DataFrame.unionByName, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    profile_exprs = [f"""struct(
            '{table}' AS table_name,
            '{column}' AS column_name,
            count(*) AS row_count,
            count_if({column} IS NULL) AS null_count,
            count_if({column} = {placeholder!r}) AS placeholders,
            count(DISTINCT nullif({column}, {placeholder!r})) AS distinct_values
        )""" for column, placeholder in PLACEHOLDERS[table].items()]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profile").selectExpr(
        "inline(profile)"
    )


def compute_batch_freshness(
    match_docs: DataFrame, deadline_hour: int = DEADLINE_HOUR
) -> DataFrame:
    """Count the results per match day that landed by the next morning's deadline (UTC).

    A result's arrival time is when the first version with a complete status landed.
    """
    is_complete = F.col("status") == COMPLETE
    results = (
        match_docs.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max_by(is_complete, "record_id").alias("complete"),
            F.max_by("date_unix", "record_id").alias("date_unix"),
            F.min(F.when(is_complete, F.unix_micros("landed_at"))).alias("arrival"),
        )
        .filter("complete AND date_unix IS NOT NULL")
    )
    deadline = (
        (epoch_day() + 1) * SECONDS_PER_DAY + deadline_hour * SECONDS_PER_HOUR
    ) * MICROS_PER_SECOND
    return (
        results.withColumn("delay", F.col("arrival") - deadline)
        .groupBy(kickoff_date().alias("match_day"))
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("count_if(delay <= 0) AS on_time"),
            F.expr("count_if(delay > 0) AS late"),
            F.expr(
                f"max(if(delay > 0, delay, NULL)) DIV {MICROS_PER_SECOND} AS max_delay_seconds"
            ),
        )
    )
