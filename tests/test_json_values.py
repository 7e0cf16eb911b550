"""Tests for JSON parsing against Python's json module. All malformed inputs are synthetic."""

import json
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from goalmouth.functions.json_records import explode_records, with_json_records
from goalmouth.functions.json_values import json_type, with_json_variants
from goalmouth.quality.files import detect_schema_drift
from goalmouth.schemas import ID_ONLY_SCHEMA
from goalmouth.sources.landing import parse_files
from tests.compare import create_df, collect_sorted_rows
from tests.feeds import day, make_landed_file

VALID_JSON = '[{"id": 1, "a": [true, null, -2.5], "b": "x\\"\\u00e9", "b": {}}, "s"]'
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def make_corrupted_variants(text: str) -> set[str]:
    """Return all substrings of the text, plus copies with a character inserted at each position."""
    positions = range(len(text) + 1)
    substrings = {text[start:end] for start in positions for end in positions}
    return substrings | {
        text[:pos] + char + text[pos:] for pos in positions for char in "]}[{,\"'\\ x\n"
    }


def test_accepts_text_if_and_only_if_it_is_a_single_json_value(spark):
    texts = make_corrupted_variants(VALID_JSON)
    parsed_df = with_json_variants(
        create_df(spark, "text string", [(text,) for text in texts]), "text", value="$"
    )
    actual = collect_sorted_rows(
        parsed_df.select("text", F.to_json("value"), json_type("value"))
    )

    assert len(actual) == len(texts)
    for text, value, value_type in actual:
        try:
            expected = json.loads(text)
        except ValueError:
            assert (value, value_type) == (None, None), text
        else:
            assert (json.loads(value), value_type) == (
                expected,
                JSON_TYPES[type(expected)],
            ), text


@pytest.mark.parametrize("under", [None, "data"])
def test_extracts_records_only_from_valid_json(spark, under):
    texts = make_corrupted_variants(
        '{"x":{"data":{"id":4}}, "data": [{"id": 1, "y": [[2]]}, {"id": 3}], "id": 5}'
    )
    texts |= make_corrupted_variants('{"data": [{"id": "1"}, 2, null, {"id": 3}]}')
    input_df = create_df(spark, "text string", [(text,) for text in texts])
    parsed_df = with_json_records(input_df, "text", ID_ONLY_SCHEMA, under)

    valid_texts, expected = set(), []
    for text in texts:
        with suppress(ValueError, TypeError, KeyError):
            value = json.loads(text)
            valid_texts.add((text,))
            value = value[under] if under else value
            expected += [
                (text, isinstance(value, list), position, record["id"])
                for position, record in enumerate(
                    value if isinstance(value, list) else [value], 1
                )
                if isinstance(record, dict) and isinstance(record.get("id"), int)
            ]
    assert (
        set(collect_sorted_rows(parsed_df.filter("valid_json").select("text")))
        == valid_texts
    )
    assert collect_sorted_rows(
        explode_records(parsed_df, "text", "in_array")
    ) == sorted(expected)


def test_type_mismatch_nulls_only_the_affected_field(make_feed):
    content = """{"homeID": "5", "awayID": {"id": 6}, "attendance": true, "id": 1,
        "team_a_xg": 2, "team_b_xg": "1.5", "home_name": "\\u017dAK", "team_b_goal_details": 0,
        "team_a_goal_details": [{"time": "7", "player_id": "x", "assist_player_id": 9}, null]}"""
    files_df = make_feed(
        landed_files=[make_landed_file("matches/m.json", content)]
    ).table("landed_files")
    row = parse_files(files_df, "matches").first()
    assert (row.homeid, row.awayid, row.attendance, row.status) == (
        None,
        None,
        None,
        None,
    )
    assert (row.id, row.team_a_xg, row.team_b_xg, row.home_name) == (
        1,
        2.0,
        None,
        "ŽAK",
    )
    assert row.team_a_goal_details == [(None, 9, "7", None, None), None]
    assert row.team_b_goal_details is None


def test_founding_year_preserves_source_formatting(make_feed):
    years = ["1899", '"1899/1946"', "1899.0", "1.9e3", "null"]
    content = ",".join(
        f'{{"id": {n}, "founded" : {year}}}' for n, year in enumerate(years)
    )
    files_df = make_feed(
        landed_files=[make_landed_file("teams/t.json", f"[{content}]")]
    ).table("landed_files")
    actual = [
        founded
        for _, founded in collect_sorted_rows(
            parse_files(files_df, "teams"), "id", "founded"
        )
    ]
    assert actual == ["1899", "1899/1946", "1899.0", "1.9e3", None]


def test_schema_drift_counts_duplicate_keys_once_and_includes_empty_documents_in_total(
    make_feed,
):
    feed = make_feed(
        landed_files=[
            make_landed_file(
                "teams/a.json", '[{"id": 1, "id": "1"}, {}, 5]', batch_date=day(0)
            ),
            make_landed_file(
                "teams/b.json",
                '[{"id": "2", "a.b": []}, {"ID": null}]',
                batch_date=day(1),
            ),
        ]
    )
    assert collect_sorted_rows(detect_schema_drift(feed.table("landed_files"))) == [
        ("teams", "ID", "null", 1, 0.25, day(1), day(1)),
        ("teams", "a.b", "array", 1, 0.25, day(1), day(1)),
        ("teams", "id", "string", 2, 0.5, day(0), day(1)),
    ]
