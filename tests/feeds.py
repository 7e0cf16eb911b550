"""Builders for small test feeds. All teams, players and responses are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from goalmouth.schemas import FEED_SCHEMAS, MATCH_DOCUMENT_SCHEMA

DAY_ONE = date(2022, 2, 5)

# IDs auto-increment, so rows built later count as newer downloads unless a test overrides the ID.
_download_id_counter = count(1_000)


def day(offset: int) -> date:
    return DAY_ONE + timedelta(days=offset)


def parse_utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_seconds(text: str) -> int:
    return int(parse_utc_datetime(text).timestamp())


def goal(player_id, time="10", assist=-1, extra=None) -> dict:
    return {
        "player_id": player_id,
        "assist_player_id": assist,
        "time": time,
        "extra": extra,
    }


def match(match_id, home=(), away=(), kickoff="2022-02-05 15:00", **overrides) -> dict:
    """Build a completed match between teams 1 and 2 with goal counts matching its goal details."""
    return {
        "record_id": next(_download_id_counter),
        "batch_date": DAY_ONE,
        "run_no": 1,
        "landed_at": parse_utc_datetime("2022-02-06 06:30"),
        "id": match_id,
        "competition_id": 1625,
        "date_unix": kickoff and to_epoch_seconds(kickoff),
        "status": "complete",
        "homeid": 1,
        "home_name": "Harbour Town",
        "homegoalcount": len(home),
        "awayid": 2,
        "away_name": "Upland Rovers",
        "awaygoalcount": len(away),
        "totalgoalcount": len(home) + len(away),
        "team_a_goal_details": list(home),
        "team_b_goal_details": list(away),
        **overrides,
    }


def team(team_id, name="Harbour Town", **overrides) -> dict:
    return {
        "record_id": next(_download_id_counter),
        "id": team_id,
        "name": name,
        **overrides,
    }


def season(player_id, known_as="Ash Vale", **overrides) -> dict:
    return {
        "record_id": next(_download_id_counter),
        "id": player_id,
        "known_as": known_as,
        "competition_id": 1625,
        "season": "2021/2022",
        "minutes_played_overall": 900,
        **overrides,
    }


def document(row: dict) -> dict:
    """Convert a parsed row to a feed JSON object, restoring field case and dropping lineage."""
    source_names = {name.lower(): name for name in MATCH_DOCUMENT_SCHEMA.names}
    lineage_columns = ("record_id", "batch_date", "run_no", "landed_at")
    return {
        source_names.get(key, key): value
        for key, value in row.items()
        if key not in lineage_columns
    }


def response(endpoint, data, request_key=None, page=1, max_page=1, **overrides) -> dict:
    pager = {"current_page": page, "max_page": max_page}
    return {
        "response_id": next(_download_id_counter),
        "batch_date": DAY_ONE,
        "fetched_at": parse_utc_datetime("2022-02-06 06:00"),
        "endpoint": endpoint,
        "request_key": request_key,
        "page": page,
        "body": json.dumps({"success": True, "pager": pager, "data": data}),
        **overrides,
    }


def make_listing_response(*match_ids, **overrides) -> dict:
    return response(
        "todays-matches", [{"id": match_id} for match_id in match_ids], **overrides
    )


def make_detail_response(row: dict, **overrides) -> dict:
    return response("match", document(row), str(row["id"]), **overrides)


def make_landed_file(path: str, content: str | None, **overrides) -> dict:
    row = {
        "file_id": next(_download_id_counter),
        "batch_date": DAY_ONE,
        "path": path,
        "content": content,
    }
    return {**row, **overrides}


def write_parquet_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMAS[table_name])), path
    )


def write_feed(folder: Path, **tables: list[dict]) -> str:
    for table_name in FEED_SCHEMAS:
        write_parquet_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, object]) -> str:
    """Write files under ``folder``, with strings unchanged and other values encoded as JSON."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            content if isinstance(content, str) else json.dumps(content), "utf-8"
        )
    return str(folder)


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*"))
