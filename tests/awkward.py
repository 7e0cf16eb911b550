"""Generate a random feed with frequent data quality issues and one hot key per entity type.

All content is synthetic, including the intentionally malformed JSON.
"""

import json
from datetime import timedelta
from itertools import batched
from random import Random

from tests import feeds

TEAM_IDS = [-1, 2**62, *range(1, 14)]
PLAYER_IDS = [-1, -(2**62), 2**62, *range(100, 130)]
MATCH_IDS = [2**40, *range(1, 400)]
COMPETITION_IDS = [1625, 7, 8, 2**40]
NAMES = [
    "Ash",
    "ash",
    "Ash ",
    "",
    "Zoë",
    "Zoë",
    'Ñu, "the" \\ wall',
    "line\nbreak",
    "😀",
    "ﬁ",
]
VALID_CLOCKS = [
    "0",
    "7",
    "007",
    "15",
    "16",
    "45",
    "45+3",
    "45+0",
    "46",
    "90",
    "90+12",
    "91",
    "100",
]
INVALID_CLOCKS = [None, "", "HT", "72'", " 46", "46\n", "1234", "45+", "+3", "٤٥"]
MEASUREMENTS = [
    None,
    "",
    "0",
    "178",
    " 80 ",
    "-1",
    "1.81",
    "n/a",
    "1234567890",
    "75\n",
    "\t75",
]
KICKOFF_DAYS = [
    "2021-11-30",
    "2021-12-30",
    "2021-12-31",
    "2022-01-01",
    "2022-01-30",
    "2022-02-06",
]
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "<html>Error</html>",
    '{"data": [{"id": 1}, {"i',
    "null",
    "[]",
    "7",
]


class _FuzzRandom(Random):
    def hot(self, values: list):
        """Return the last value (the hot key) a third of the time, else a random value or None."""
        return (
            values[-1] if self.random() < 1 / 3 else self.or_null(self.choice(values))
        )

    def or_null(self, value):
        return None if self.random() < 0.05 else value

    def mostly(self, default, alternatives: list):
        return self.choice(alternatives) if self.random() < 0.1 else default

    def moment(self) -> tuple:
        offset = self.randrange(4)
        delay = timedelta(
            minutes=self.choice([0, 30, 60, 90]), microseconds=self.choice([0, 0, 1])
        )
        return (
            feeds.day(offset),
            feeds.parse_utc_datetime("2022-02-06 06:00") + timedelta(offset) + delay,
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    dice = _FuzzRandom(seed)
    parsed_tables = {
        "match_docs": [_random_match(dice) for _ in range(900)],
        "player_seasons": [_random_season(dice) for _ in range(300)],
        "team_docs": [_random_team(dice) for _ in range(25)],
        "league_docs": [_random_league(dice, record_id) for record_id in range(12)],
    }
    tables = {
        name: rows + dice.choices(rows, k=len(rows) // 10)
        for name, rows in parsed_tables.items()
    }
    tables["landed_files"] = [_random_file(dice) for _ in range(200)]
    tables["api_responses"] = [_random_response(dice) for _ in range(300)]
    tables["api_responses"] += [
        feeds.response(
            "league-list", [*map(feeds.document, page)], page=page_number, max_page=4
        )
        for page_number, page in enumerate(batched(tables["league_docs"], 5), start=1)
    ]
    tables["key_lines"] = [
        _random_key_line(dice, k, n) for k in ("team", "player") for n in range(1, 30)
    ]
    for rows in tables.values():
        dice.shuffle(rows)
    return tables


def _random_goal(dice: _FuzzRandom) -> dict | None:
    clock = dice.choice(INVALID_CLOCKS if dice.random() < 0.05 else VALID_CLOCKS)
    extra = dice.choice([None, None, None, None, "(PG)", "(OG)", "(og)", ""])
    goal = feeds.goal(dice.hot(PLAYER_IDS), clock, dice.hot(PLAYER_IDS[::-1]), extra)
    return None if dice.random() < 0.01 else goal


def _random_kickoff(dice: _FuzzRandom) -> str:
    return f"{dice.choice(KICKOFF_DAYS)} {dice.choice(['00:00:00', '06:00:00', '23:59:59'])}"


def _random_match(dice: _FuzzRandom, match_ids: list[int] = MATCH_IDS) -> dict:
    home_goals, away_goals = (
        [_random_goal(dice) for _ in range(dice.choice([0, 0, 1, 1, 2, 4]))]
        for _ in range(2)
    )
    batch_date, landed_at = dice.moment()
    row = feeds.match(
        dice.hot(match_ids),
        home_goals,
        away_goals,
        dice.or_null(_random_kickoff(dice)),
        batch_date=batch_date,
        landed_at=landed_at,
        run_no=dice.randint(1, 1 + batch_date.day % 3),
        competition_id=dice.hot(COMPETITION_IDS),
        status=dice.mostly("complete", [None, "Complete", "suspended"]),
        homeid=dice.hot(TEAM_IDS),
        awayid=dice.or_null(dice.choice(TEAM_IDS)),
        home_name=dice.hot(NAMES),
        away_name=dice.hot(NAMES),
        stadium_name=dice.hot(NAMES),
        stadium_location=dice.choice([None, "", "Quay 1"]),
        attendance=dice.choice([None, -1, 0, 500, 500, 501, dice.randrange(9_000)]),
        team_a_xg=dice.mostly(dice.randrange(1, 400) / 100, [None, 0.0, -1.0, 30.0]),
        team_b_xg=dice.mostly(dice.randrange(1, 400) / 100, [None, 0.0, 900.0]),
    )
    for count_field in ("homegoalcount", "awaygoalcount", "totalgoalcount"):
        row[count_field] = dice.mostly(row[count_field], [None, -1, 3])
    for goals_field in ("team_a_goal_details", "team_b_goal_details"):
        row[goals_field] = dice.or_null(row[goals_field])
    return row


def _random_season(dice: _FuzzRandom) -> dict:
    return feeds.season(
        dice.hot(PLAYER_IDS[:-5]),
        dice.hot(NAMES),
        competition_id=dice.hot(COMPETITION_IDS),
        season=dice.or_null(dice.choice(["2020/2021", "2021/2022"])),
        age=dice.choice([None, 0, 19, 23, 24]),
        club_team_id=dice.hot(TEAM_IDS[:5]),
        height=dice.choice(MEASUREMENTS),
        weight=dice.choice(MEASUREMENTS),
        position=dice.choice([None, "", "Forward", "forward", "Defender"]),
        nationality=dice.choice([None, "Norland", "Sudland"]),
        last_match_timestamp=dice.mostly(
            feeds.to_epoch_seconds(_random_kickoff(dice)), [None, 0]
        ),
        minutes_played_overall=dice.choice([None, -1, 0, 300, 900, 2_000]),
    )


def _random_team(dice: _FuzzRandom) -> dict:
    return feeds.team(
        dice.hot(TEAM_IDS),
        dice.hot(NAMES),
        country=dice.choice([None, "Norland", "Sudland"]),
        continent=dice.choice([None, "North"]),
        founded=dice.choice(MEASUREMENTS),
    )


def _random_league(dice: _FuzzRandom, record_id: int) -> dict:
    years = dice.sample(range(2018, 2022), dice.randrange(4))
    seasons = [
        dice.or_null({"id": dice.hot(COMPETITION_IDS), "year": year, "country": "x"})
        for year in years
    ]
    names = {field: dice.hot(NAMES) for field in ("name", "country", "league_name")}
    return {"record_id": record_id, "season": dice.or_null(seasons), **names}


def _random_payload(dice: _FuzzRandom, kind: str):
    """Generate a document or an array of documents, some with non-integer IDs."""
    build_row = {
        "match": lambda d: _random_match(d, MATCH_IDS[:30]),
        "team": _random_team,
        "player": _random_season,
    }[kind]

    def make_document() -> dict:
        document = feeds.document(build_row(dice))
        return {
            **document,
            "id": dice.mostly(document["id"], ["7", 7.5, True]),
            "odds": [{"x": 2}],
        }

    if dice.random() < (0.9 if kind == "match" else 0.3):
        return make_document()
    return [
        dice.mostly(make_document(), [None, 3, '{"id": 3}', [{"id": 3}], {}])
        for _ in range(3)
    ]


def _random_file(dice: _FuzzRandom) -> dict:
    kind, folder = dice.choice(
        [("match", "matches"), ("team", "teams"), ("player", "players")]
    )
    edge_case_paths = [
        f"{folder}/a.json.tmp",
        f"{folder}/a.JSON",
        f"{folder}/_a b%.json",
        "../a.json",
    ]
    content = json.dumps(_random_payload(dice, kind), indent=dice.choice([None, 1]))
    return feeds.make_landed_file(
        dice.mostly(f"{folder}/{kind}_{dice.randrange(20)}.json", edge_case_paths),
        dice.mostly(
            content, [*MALFORMED_BODIES, content + "}", content + content, content[:-1]]
        ),
        batch_date=dice.moment()[0],
    )


def _random_response(dice: _FuzzRandom) -> dict:
    endpoint = dice.choice(
        [
            "match",
            "match",
            "team",
            "player",
            "todays-matches",
            "league-matches",
            "league-players",
        ]
    )
    if endpoint in ("match", "team", "player"):
        keys = {"match": MATCH_IDS[:30], "team": TEAM_IDS, "player": PLAYER_IDS}[
            endpoint
        ]
        data = _random_payload(dice, endpoint)
    else:
        keys = COMPETITION_IDS
        kind = "player" if endpoint == "league-players" else "match"
        data = [_random_payload(dice, kind) for _ in range(dice.randrange(6))]
    key = dice.choice(keys)
    batch_date, fetched_at = dice.moment()
    row = feeds.response(
        endpoint,
        data,
        dice.mostly(str(key), [None, f"0{key}", f" {key}"]),
        page=dice.randint(1, 3),
        max_page=3,
        batch_date=batch_date,
        fetched_at=fetched_at,
    )
    error_bodies = [
        *MALFORMED_BODIES,
        '{"success": "true", "data": null}',
        '{"success": false, "data": []}',
    ]
    return {**row, "body": dice.mostly(row["body"], error_bodies)}


def _random_key_line(dice: _FuzzRandom, kind: str, line_no: int) -> dict:
    key = dice.choice(TEAM_IDS if kind == "team" else PLAYER_IDS)
    malformed_lines = [
        None,
        "",
        f"{key}?",
        f'"{key}"',
        f"{key},1",
        f"\t{key}",
        f"{key}\r",
    ]
    line = dice.choice([str(key), f" 0{key} ", dice.choice(malformed_lines)])
    return {"file_name": f"{kind}.csv", "kind": kind, "line_no": line_no, "line": line}
