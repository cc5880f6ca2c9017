"""Generate a small archive with far more data quality issues than real data.

All names, lines and errors are synthetic. Values are sampled from short lists so that nulls,
duplicates, ties and orphaned foreign keys are common. A third of the deliveries are duplicates
of a single row.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import StructType

from stumpline.sources import schemas

TEAMS = ["Owls", "Foxes", "Herons", "Élans", "owls", "Foxes ", "NULL"]
VENUES = [
    "North",
    "South, Upper",
    'The "Bowl"',
    " North",
    "Ωmega\\Park",
    "NULL",
    "n/a",
    "𝒵 Field",
]
NAMES = [
    "A. Rao",
    "A Rao",
    "a rao ",
    "A Roa",
    "Zoë O'Dell",
    "Zo Odell",
    "Τεδιβ",
    "007",
    "B, Khan",
]
HANDS = ["Left-hand bat", "left-hand bat", "LEFT", "RHB", " Right-hand bat"]
SKILLS = ["Off spin", "off spin", "Fast", "N/A", " null "]
OUT_TYPES = [
    "caught",
    "Caught",
    " bowled ",
    "lbw",
    "stumped",
    "caught and bowled",
    "n/a",
    "NULL",
]
MATCH_IDS = [*range(1, 26), 1_500, -7, 3_000_000_000]
PLAYER_IDS = [*range(1, 15), 5_000_000_000]
DAYS = [date(2019, 12, 31) + timedelta(days=97 * step) for step in range(16)]
START = datetime(2021, 12, 31, 22, 0)

# Raw CSV field values for each data type, as (valid values, invalid values).
FIELD_TEXT = {
    "bigint": (["3", "+4", "1500", "-7", "99", "3000000000"], ["M7", "12.0", "9" * 20]),
    "int": (
        ["0", "1", "6", "50", "100", "-1", "2021"],
        ["12 runs", "27.5", "3000000000"],
    ),
    "date": (["2020-02-29", "2023-12-31"], ["2021-02-30", "3/14/2019", "tbc", "NULL"]),
    "boolean": (["true", "FALSE", "True"], ["0", "1", "2", "yes"]),
    "decimal(10,0)": (
        ["12", "2.5", "-2.5", "9999999999"],
        ["9999999999.5", "12345678901", "x"],
    ),
    "timestamp_ntz": (["2021-03-04 05:06:07.000000", "2021-03-04"], []),
    "string": (
        ["Owls", '"South, Upper"', " padded ", "NULL", "007", "Zoë", "#1", "a\\b"],
        [],
    ),
}


class _RandomRowGenerator(random.Random):
    def row(self, null_rate: float = 0.05, **choices: list) -> dict:
        return {
            name: None if self.random() < null_rate else self.choice(values)
            for name, values in choices.items()
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def _scoring_value_choices() -> dict[str, list]:
    return {
        "match_id": [*MATCH_IDS, *MATCH_IDS[:3] * 5, 404],
        "innings_no": [1, 1, 1, 2, 2, 2, 3],
        "over_id": [1, 2, 6, 7, 10, 11, 15, 16, 20] * 2 + [0, 21],
        "ball_id": [1, 2, 3],
        "striker": [*PLAYER_IDS, 1, 1, 1, 1, 404],
        "bowler": [*PLAYER_IDS[:9], 404],
        "runs_scored": [0, 0, 0, 0, 1, 1, 1, 2, 3, 4, 4, 5, 6, 6, 44, -1, -30],
        "extra_runs": [0] * 12 + [1, 1, 5, -1],
        "wides": [0] * 12 + [1],
        "noballs": [0] * 12 + [1],
        "out_type": [None] * 20 + OUT_TYPES,
        "lbw": [False] * 9 + [True],
        "bowler_wicket": [False] * 7 + [True],
    }


def _generate_deliveries(rng: _RandomRowGenerator) -> list[dict]:
    choices = {
        **_scoring_value_choices(),
        "team_batting": TEAMS,
        "team_bowling": TEAMS,
        "non_striker": PLAYER_IDS,
        "player_out": [None] * 90 + PLAYER_IDS,
        "fielder": PLAYER_IDS,
        "bowled_at": [START + timedelta(minutes=5 * step) for step in range(80)]
        + [START + timedelta(minutes=35 * step, microseconds=1) for step in range(12)],
        "received_at": [datetime(year, 1, 1) for year in (2021, 2022, 2023)] + [START],
        "commentary": ['a shout of "wait", then olé', "", " ", "two\nlines"],
    }
    rows = rng.with_repeats([rng.row(0.03, **choices) for _ in range(2_500)])
    hot_key_row = rng.row(0, **choices) | {
        "match_id": 1,
        "innings_no": 1,
        "over_id": 3,
        "striker": 1,
        "bowler": 2,
        **dict.fromkeys(["runs_scored", "extra_runs", "wides", "noballs"], 0),
    }
    rows += [hot_key_row] * (len(rows) // 2) + [{}]
    rng.shuffle(rows)
    return rows


def _matches(rng: _RandomRowGenerator) -> list[dict]:
    def make_match(match_id: int | None) -> dict:
        teams = rng.choices(TEAMS[:4] * 4 + TEAMS, k=2)
        return {"match_id": match_id} | rng.row(
            match_sk=[1, 2, 3],
            team1=teams[:1],
            team2=teams[1:],
            match_date=DAYS,
            season_year=[2019, 2021, 2022, 2023],
            venue_name=VENUES,
            country_name=["Veshmara", "Isles, The"],
            toss_winner=teams * 4 + ["NULL"],
            match_winner=teams * 4 + ["NULL"],
            toss_name=["bat", "field", "BAT", " field ", "NULL"],
            win_type=["runs", "wickets", "Runs"],
            outcome_type=["Decided", "No result", "abandoned "],
            win_margin=[-1, 7, 8, 9, 49, 50, 99, 100],
        )

    ids = [*MATCH_IDS, *rng.sample(MATCH_IDS, 5), *range(100, 160), None, None]
    return rng.with_repeats([*map(make_match, ids), {}])


def _players(rng: _RandomRowGenerator) -> list[dict]:
    choices = {
        "player_name": NAMES,
        "dob": DAYS[:2],
        "batting_hand": HANDS,
        "bowling_skill": SKILLS,
    }
    ids = [*PLAYER_IDS[:-2], PLAYER_IDS[-1], *rng.sample(PLAYER_IDS[:9], 5), None]
    return rng.with_repeats(
        [{"player_id": player_id} | rng.row(0.1, **choices) for player_id in ids]
    )


def _appearances(rng: _RandomRowGenerator) -> list[dict]:
    choices = {
        "playermatch_key": [Decimal(1), Decimal(9_999_999_999)],
        "match_id": [*MATCH_IDS, 404],
        "player_id": PLAYER_IDS,
        "player_name": NAMES,
        "dob": DAYS,
        "batting_hand": HANDS,
        "player_team": TEAMS[:2] * 6 + TEAMS,
        "season_year": [2019, 2024],
        "is_manofthematch": [True, False],
        "age_as_on_match": [-1, 20, 34, 35, 120],
    }
    return rng.with_repeats([rng.row(**choices) for _ in range(500)])


def _generate_corrections(rng: _RandomRowGenerator) -> list[dict]:
    choices = {
        **_scoring_value_choices(),
        "issued_at": [START, START + timedelta(hours=1)],
        "change_type": [
            "upsert",
            "upsert",
            "Upsert",
            "delete",
            "DELETE",
            "query",
            " delete",
        ],
    }
    return rng.with_repeats(
        [{"correction_id": n} | rng.row(**choices) for n in range(400)]
    )


def _generate_landed_lines(rng: _RandomRowGenerator, schema: StructType) -> list[dict]:
    field_choices = []
    for field in schema:
        valid, invalid = FIELD_TEXT[field.dataType.simpleString()]
        field_choices.append([*valid * 3, *(invalid if rng.random() < 0.7 else []), ""])

    def make_line() -> str:
        fields = [rng.choice(options) for options in field_choices] + ["surplus", ""]
        return ",".join(
            fields[
                : rng.choice(
                    [len(field_choices)] * 12 + [0, 1, 5, len(field_choices) + 2]
                )
            ]
        )

    rows = []
    for file_name, hours in (("b.csv", 0), ("a.csv", 0), ("c d=1.csv", -1)):
        data_lines = [make_line() for _ in range(40)]
        lines = [
            ",".join(map(str.title, schema.names)),
            *data_lines,
            data_lines[0],
            "   ",
        ]
        file_metadata = {
            "file_name": file_name,
            "landed_at": START + timedelta(hours=hours),
        }
        rows += [
            file_metadata | {"line_no": n, "line": text}
            for n, text in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    return rows


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every archive table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    teams = [
        rng.row(team_id=[1, 2, 3], team_name=[t], league_name=["A", "B"])
        for t in TEAMS[:5]
    ]
    return {
        "ball_by_ball": _generate_deliveries(rng),
        "match_info": _matches(rng),
        "player": _players(rng),
        "player_match": _appearances(rng),
        "team": rng.with_repeats(teams),
        "ball_corrections": _generate_corrections(rng),
        "ball_csv": _generate_landed_lines(rng, schemas.DELIVERY),
        "match_csv": _generate_landed_lines(rng, schemas.MATCH),
        "player_match_csv": _generate_landed_lines(rng, schemas.APPEARANCE),
        "player_csv": _generate_landed_lines(rng, schemas.PLAYER),
    }
