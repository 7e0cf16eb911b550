"""Explicit schemas for all inputs and stored tables. Schemas are never inferred from data.

Inference requires an extra pass over the input and depends on the data: a day without away goals
would get a different schema from every other day.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT_TYPE = IntegerType()
LONG_TYPE = LongType()
DOUBLE_TYPE = DoubleType()
STRING_TYPE = StringType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


# JSON document schemas. Field names match the feed's keys exactly. ``team_a`` is the home team.

GOAL_SCHEMA = _struct(
    player_id=LONG_TYPE,
    assist_player_id=LONG_TYPE,
    time=STRING_TYPE,
    extra=STRING_TYPE,
    type=STRING_TYPE,
)

MATCH_DOCUMENT_SCHEMA = _struct(
    id=LONG_TYPE,
    competition_id=LONG_TYPE,
    date_unix=LONG_TYPE,
    status=STRING_TYPE,
    homeID=LONG_TYPE,
    home_name=STRING_TYPE,
    homeGoalCount=LONG_TYPE,
    awayID=LONG_TYPE,
    away_name=STRING_TYPE,
    awayGoalCount=LONG_TYPE,
    totalGoalCount=LONG_TYPE,
    stadium_name=STRING_TYPE,
    stadium_location=STRING_TYPE,
    attendance=LONG_TYPE,
    team_a_xg=DOUBLE_TYPE,
    team_b_xg=DOUBLE_TYPE,
    team_a_goal_details=ArrayType(GOAL_SCHEMA),
    team_b_goal_details=ArrayType(GOAL_SCHEMA),
)

_STARTERS_TYPE = ArrayType(_struct(player_id=LONG_TYPE, shirt_number=LONG_TYPE))

LINEUP_DOCUMENT_SCHEMA = _struct(
    id=LONG_TYPE,
    competition_id=LONG_TYPE,
    date_unix=LONG_TYPE,
    homeID=LONG_TYPE,
    awayID=LONG_TYPE,
    team_a_goal_details=ArrayType(GOAL_SCHEMA),
    team_b_goal_details=ArrayType(GOAL_SCHEMA),
    lineups=_struct(team_a=_STARTERS_TYPE, team_b=_STARTERS_TYPE),
)

TEAM_DOCUMENT_SCHEMA = _struct(
    id=LONG_TYPE,
    name=STRING_TYPE,
    english_name=STRING_TYPE,
    country=STRING_TYPE,
    continent=STRING_TYPE,
    founded=STRING_TYPE,
)

PLAYER_DOCUMENT_SCHEMA = _struct(
    id=LONG_TYPE,
    first_name=STRING_TYPE,
    last_name=STRING_TYPE,
    age=LONG_TYPE,
    club_team_id=LONG_TYPE,
    height=STRING_TYPE,
    weight=STRING_TYPE,
    position=STRING_TYPE,
    nationality=STRING_TYPE,
    known_as=STRING_TYPE,
    competition_id=LONG_TYPE,
    last_match_timestamp=LONG_TYPE,
)

LEAGUE_DOCUMENT_SCHEMA = _struct(
    name=STRING_TYPE,
    country=STRING_TYPE,
    league_name=STRING_TYPE,
    season=ArrayType(_struct(id=LONG_TYPE, year=LONG_TYPE, country=STRING_TYPE)),
)

ID_ONLY_SCHEMA = _struct(id=LONG_TYPE)

ROSTER_ENTRY_SCHEMA = _struct(
    id=LONG_TYPE, known_as=STRING_TYPE, position=STRING_TYPE, club_team_id=LONG_TYPE
)

# Document schema for each landing subfolder.
DOCUMENT_SCHEMAS = {
    "matches": MATCH_DOCUMENT_SCHEMA,
    "teams": TEAM_DOCUMENT_SCHEMA,
    "players": PLAYER_DOCUMENT_SCHEMA,
}


# Parquet feed tables. Record, file and response ids are assigned at download; higher ids are newer.

FEED_SCHEMAS = {
    "match_docs": _struct(
        record_id=LONG_TYPE,
        batch_date=DATE_TYPE,
        run_no=INT_TYPE,
        landed_at=TIMESTAMP_TYPE,
        **_get_column_types(MATCH_DOCUMENT_SCHEMA),
    ),
    "team_docs": _struct(
        record_id=LONG_TYPE, **_get_column_types(TEAM_DOCUMENT_SCHEMA)
    ),
    "player_seasons": _struct(
        record_id=LONG_TYPE,
        **_get_column_types(PLAYER_DOCUMENT_SCHEMA),
        season=STRING_TYPE,
        minutes_played_overall=LONG_TYPE,
        appearances_overall=LONG_TYPE,
    ),
    "league_docs": _struct(
        record_id=LONG_TYPE, **_get_column_types(LEAGUE_DOCUMENT_SCHEMA)
    ),
    "landed_files": _struct(
        file_id=LONG_TYPE, batch_date=DATE_TYPE, path=STRING_TYPE, content=STRING_TYPE
    ),
    "api_responses": _struct(
        response_id=LONG_TYPE,
        batch_date=DATE_TYPE,
        fetched_at=TIMESTAMP_TYPE,
        endpoint=STRING_TYPE,
        request_key=STRING_TYPE,
        page=INT_TYPE,
        body=STRING_TYPE,
    ),
    "key_lines": _struct(
        file_name=STRING_TYPE, kind=STRING_TYPE, line_no=LONG_TYPE, line=STRING_TYPE
    ),
    "quality_checks": _struct(
        check_no=LONG_TYPE,
        check_sql=STRING_TYPE,
        db=STRING_TYPE,
        expected_result=LONG_TYPE,
    ),
}


# The star schema: the goals fact table and its four dimensions.

STAR_TABLE_SCHEMAS = {
    "matches": _struct(
        match_id=LONG_TYPE,
        homeid=LONG_TYPE,
        home_name=STRING_TYPE,
        homegoalcount=LONG_TYPE,
        awayid=LONG_TYPE,
        away_name=STRING_TYPE,
        awaygoalcount=LONG_TYPE,
        competition_id=LONG_TYPE,
        date_unix=LONG_TYPE,
        totalgoalcount=LONG_TYPE,
        stadium_location=STRING_TYPE,
        stadium_name=STRING_TYPE,
        attendance=LONG_TYPE,
        team_a_xg=DOUBLE_TYPE,
        team_b_xg=DOUBLE_TYPE,
        status=STRING_TYPE,
    ),
    "time": _struct(
        date_unix=LONG_TYPE,
        ko_ts=TIMESTAMP_TYPE,
        hour=INT_TYPE,
        day=INT_TYPE,
        week=INT_TYPE,
        month=INT_TYPE,
        year=INT_TYPE,
        weekday=INT_TYPE,
    ),
    "goals": _struct(
        match_id=LONG_TYPE,
        competition_id=LONG_TYPE,
        homeid=LONG_TYPE,
        awayid=LONG_TYPE,
        date_unix=LONG_TYPE,
        assist_player_id=LONG_TYPE,
        extra=STRING_TYPE,
        player_id=LONG_TYPE,
        time=STRING_TYPE,
        goal_id=LONG_TYPE,
        goal_no=INT_TYPE,
        side=STRING_TYPE,
        team_id=LONG_TYPE,
        minute=INT_TYPE,
        added=INT_TYPE,
    ),
    "teams": _struct(
        team_id=LONG_TYPE,
        name=STRING_TYPE,
        english_name=STRING_TYPE,
        country=STRING_TYPE,
        continent=STRING_TYPE,
        founded=INT_TYPE,
    ),
    "players": _struct(
        player_id=LONG_TYPE,
        first_name=STRING_TYPE,
        last_name=STRING_TYPE,
        age=LONG_TYPE,
        club_team_id=LONG_TYPE,
        height=INT_TYPE,
        weight=INT_TYPE,
        position=STRING_TYPE,
        nationality=STRING_TYPE,
        known_as=STRING_TYPE,
    ),
}

PRIMARY_KEYS = {
    "matches": "match_id",
    "time": "date_unix",
    "goals": "goal_id",
    "teams": "team_id",
    "players": "player_id",
}

# Foreign key columns and the tables they reference. These constraints are not enforced.
FOREIGN_KEYS = {
    "goals": {
        "match_id": "matches",
        "date_unix": "time",
        "homeid": "teams",
        "awayid": "teams",
        "player_id": "players",
        "assist_player_id": "players",
    },
    "matches": {"date_unix": "time", "homeid": "teams", "awayid": "teams"},
    "players": {"club_team_id": "teams"},
}

# Lineage columns stored with each row: its daily batch, its version among the parsed match
# documents, or its position in a goal list. They are null for rows loaded any other way.
_LINEAGE_SCHEMAS = {
    "matches": _struct(batch_date=DATE_TYPE, record_id=LONG_TYPE),
    "time": _struct(batch_date=DATE_TYPE),
    "goals": _struct(batch_date=DATE_TYPE, side_no=INT_TYPE),
    "teams": _struct(batch_date=DATE_TYPE),
    "players": _struct(batch_date=DATE_TYPE),
}

STORED_TABLE_SCHEMAS = {
    table: StructType([*schema, *_LINEAGE_SCHEMAS[table]])
    for table, schema in STAR_TABLE_SCHEMAS.items()
}
