"""Parsers for the feed's API responses: ``{"success": ..., "pager": {...}, "data": ...}``.

Requests fail intermittently, so a body may be missing, truncated or an error page. Such a response
yields no payload and raises no error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmouth.functions.json_records import explode_records, with_json_records
from goalmouth.functions.json_values import (
    as_integer,
    get_field,
    records,
    with_json_variants,
)
from goalmouth.schemas import ID_ONLY_SCHEMA, LEAGUE_DOCUMENT_SCHEMA

# Endpoints with known payload schemas.
DAY_LISTING = "todays-matches"
LEAGUE_LIST = "league-list"
LEAGUE_MATCHES = "league-matches"
LEAGUE_PLAYERS = "league-players"
MATCH = "match"
TEAM = "team"
PLAYER = "player"

PAGED_ENDPOINTS = (DAY_LISTING, LEAGUE_LIST, LEAGUE_MATCHES, LEAGUE_PLAYERS)


def parse_envelopes(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Parse response bodies for the given endpoints, or for all endpoints if none are given.

    Adds the payload as the variant ``data``, the pager's ``current_page`` and ``max_page``, and
    ``succeeded``. Each page is a separate response, so all pages are included.
    """
    if endpoints:
        responses = responses.filter(F.col("endpoint").isin(*endpoints))
    parsed = with_json_variants(
        responses,
        "body",
        data="$.data",
        current_page="$.pager.current_page",
        max_page="$.pager.max_page",
        succeeded="$.success",
    )
    return parsed.withColumns(
        {
            "current_page": as_integer("current_page", "int"),
            "max_page": as_integer("max_page", "int"),
            "succeeded": F.expr("to_json(succeeded) <=> 'true'"),
        }
    )


def explode_payloads(responses: DataFrame) -> DataFrame:
    """Explode payloads into one row per ``record``, preserved as a variant regardless of schema."""
    return (
        parse_envelopes(responses)
        .select("*", F.posexplode(records("data")).alias("index", "record"))
        .select(
            "response_id",
            (F.col("index") + 1).alias("record_no"),
            "endpoint",
            "current_page",
            "max_page",
            as_integer(get_field("record", "id")).alias("id"),
            "record",
        )
    )


def parse_payload_records(
    responses: DataFrame, schema: StructType, *endpoints: str
) -> DataFrame:
    """Filter responses to the given endpoints and parse their payloads into typed ``records``."""
    endpoint_responses = responses.filter(F.col("endpoint").isin(*endpoints))
    return with_json_records(endpoint_responses, "body", schema, under="data")


def documents(responses: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    """Return one endpoint's typed records, using the response id as ``record_id``."""
    payloads = parse_payload_records(responses, schema, endpoint)
    exploded = explode_records(payloads, "response_id", "batch_date")
    return exploded.withColumnRenamed("response_id", "record_id")


def extract_leagues(responses: DataFrame) -> DataFrame:
    """Extract the leagues from all league list pages, with ``response_id`` and ``league_no``."""
    return (
        parse_payload_records(responses, LEAGUE_DOCUMENT_SCHEMA, LEAGUE_LIST)
        .selectExpr("response_id", "posexplode(records) AS (index, league)")
        .selectExpr("response_id", "index + 1 AS league_no", "league.*")
    )


def extract_match_occurrences(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``match_id`` occurrence in a daily listing (``listed``) or match document."""
    valid_payloads = (
        parse_payload_records(responses, ID_ONLY_SCHEMA, DAY_LISTING, MATCH)
        .withColumn("listed", F.col("endpoint") == DAY_LISTING)
        .filter("listed = in_array")
    )
    occurrences = explode_records(valid_payloads, "batch_date", "listed", *extra_cols)
    return occurrences.selectExpr("batch_date", "id AS match_id", "listed", *extra_cols)
