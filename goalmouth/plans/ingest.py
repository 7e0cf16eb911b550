"""Extract documents from feed responses and write them to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from goalmouth.functions.json_records import explode_records
from goalmouth.functions.json_values import json_type, get_field, records
from goalmouth.functions.text import parse_canonical_id
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.versions import first_per_key
from goalmouth.schemas import ROSTER_ENTRY_SCHEMA
from goalmouth.sources.csv_files import export_csv, read_csv
from goalmouth.sources.landing import land_files, pack_files
from goalmouth.sources.responses import (
    LEAGUE_PLAYERS,
    PLAYER,
    TEAM,
    parse_envelopes,
    parse_payload_records,
    explode_payloads,
)
from goalmouth.sources.scratch import materialize
from goalmouth.sources.tables import read_table
from goalmouth.star.dimensions import league_seasons

RAW_RECORD_SCHEMA = (
    StructType()
    .add("response_id", LongType())
    .add("record_no", IntegerType())
    .add("endpoint", StringType())
    .add("current_page", IntegerType())
    .add("max_page", IntegerType())
    .add("id", LongType())
    .add("json_type", StringType())
    .add("record", StringType())
)


def land_raw_records(responses: DataFrame, path: str) -> None:
    """Write all response records as JSON Lines, partitioned by endpoint."""
    # Partition by a copy of the column, because not every string round-trips through a folder name.
    extra_cols = {"source": F.col("endpoint"), "json_type": json_type("record")}
    raw_records = explode_payloads(responses).withColumns(extra_cols)
    # Endpoint cardinality is low, so each task writes its own files without a shuffle.
    writer = raw_records.write.option("partitionOverwriteMode", "static").partitionBy(
        "source"
    )
    writer.json(path, mode="overwrite")


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records, returning each as a JSON string."""
    # When read as text, JSON strings lose their quotes, while other values keep their JSON form.
    record_expr = """CASE json_type
        WHEN 'string' THEN to_json(CAST(record AS variant))
        WHEN 'null' THEN 'null'
        ELSE record END"""
    raw_records = read_table(spark, path, RAW_RECORD_SCHEMA, "json")
    return raw_records.withColumn("record", F.expr(record_expr)).drop(
        "json_type", "source"
    )


def get_latest_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per requested team or player, ignoring later failures."""
    valid_responses = (
        parse_envelopes(responses, TEAM, PLAYER)
        .withColumns(
            {"id": parse_canonical_id("request_key"), "items": records("data")}
        )
        .filter("id IS NOT NULL AND size(items) > 0")
    )
    first_record = F.col("items")[0]
    name = F.when(F.col("endpoint") == TEAM, get_field(first_record, "name")).otherwise(
        get_field(first_record, "known_as")
    )
    response_versions = valid_responses.select(
        F.col("endpoint").alias("kind"),
        "id",
        "response_id",
        "batch_date",
        F.size("items").alias("records"),
        name.cast("string").alias("name"),
        F.to_json("data").alias("content"),
    )
    return first_per_key(response_versions, ["kind", "id"], ["response_id DESC"])


def land_listed_documents(
    requested_keys: DataFrame,
    responses: DataFrame,
    landing_folder: str,
    packed: bool = True,
) -> DataFrame:
    """Land the document for each requested ``kind`` and ``id``, and report which were found.

    A document's path is derived from its key, so landing it again overwrites it, whether it is
    ``packed`` or written as a separate file.
    """
    requested_docs = materialize(
        requested_keys.join(
            get_latest_valid_responses(responses), ["kind", "id"], "left"
        )
    )
    path = F.format_string("%ss/%s_%d.json", "kind", "kind", "id")
    files = requested_docs.filter("content IS NOT NULL").withColumn("path", path)
    if packed:
        versioned_files = files.withColumnRenamed("response_id", "file_id")
        pack_files(versioned_files, landing_folder, ["teams", "players"])
    else:
        land_files(files, landing_folder)
    return requested_docs.drop("content", "batch_date").fillna({"records": 0})


def build_competition_rosters(
    responses: DataFrame, player_seasons: DataFrame
) -> DataFrame:
    """Build each league season's roster from all pages, keeping the latest entry per player."""
    pages = (
        parse_payload_records(responses, ROSTER_ENTRY_SCHEMA, LEAGUE_PLAYERS)
        .filter(F.col("in_array") & F.col("request_key").rlike(r"\A[0-9]{1,18}\z"))
        .withColumn("competition_id", F.col("request_key").try_cast("long"))
    )
    entries = explode_records(pages, "competition_id", "response_id", "page")
    latest_entries = first_per_key(
        entries, ["competition_id", "id"], ["response_id DESC", "record_no DESC"]
    )
    players_with_profile = player_seasons.select(
        "id", F.lit(True).alias("has_profile")
    ).distinct()
    return lookup_join(latest_entries, players_with_profile, ["id"]).select(
        "competition_id",
        F.col("id").alias("player_id"),
        "known_as",
        "position",
        "club_team_id",
        "page",
        F.col("has_profile").isNotNull().alias("has_profile"),
    )


def export_league_seasons(league_docs: DataFrame, path: str) -> DataFrame:
    """Export one CSV row per listed league season, then read the export back and return it."""
    seasons = league_seasons(league_docs).drop("record_id", "record_no")
    export_csv(seasons, path)
    return read_csv(seasons.sparkSession, path, seasons.schema)
