"""Test exploratory queries and data quality reports against manually computed results.

The tests share a small archive with null keys, duplicate rows, ties and boundary values.
"""

from datetime import date, datetime, timedelta

import pytest

from stumpline import catalog
from tests.support import (
    assert_same_rows,
    make_delivery,
    measured,
    make_records,
    collect_tuples,
    write_archive,
)

QUERIES = catalog.get_queries()
NOON = datetime(2024, 5, 31, 12)
HOUR, BORN = timedelta(hours=1), date(1990, 1, 1)

DELIVERIES = make_records(
    "match_id innings_no over_id ball_id striker runs_scored wides out_type lbw received_at",
    *[(1, 1, 1, 1, 1, 4, 0, None, False, NOON + HOUR)] * 2,
    (1, 1, 1, 4, 1, None, 1, "n/a", True, NOON + 24 * HOUR),
    (1, 2, 3, 1, 3, 6, 0, "lbw", None, NOON + 25 * HOUR),
    (2, 1, 1, 1, 3, 6, 0, None, False, None),
    (None, 1, 7, 1, 1, 90, 0, None, False, NOON - HOUR),
    (2, None, 16, 1, None, 80, 0, None, False, NOON),
)
MATCHES = make_records(
    "match_id team1 team2 season_year venue_name match_winner win_type win_margin outcome_type",
    (1, "Owls", "Foxes", 2024, "North", "Owls", "runs", 2, "Decided"),
    (1, "Owls", "Foxes", 2024, "north ", "Owls", "runs", 3, "Decided"),
    (None, None, "OWLS", None, None, None, None, None, None),
    (3, "Foxes", "Owls", 2024, None, "Owls", "wickets", 10, "Decided"),
)
PLAYERS = make_records(
    "player_id player_name dob",
    (1, "A. Rao", BORN),
    (2, "A Roa", BORN),
    *[(3, "a rao", None)] * 2,
    (4, "A Raomin", BORN),
    (None, "A Rao", BORN),
)
APPEARANCES = make_records(
    "match_id player_id player_team age_as_on_match",
    (1, 1, "Owls", 35),
    (None, 2, "Foxes", 20),
)

EXPECTED = {
    "highest_innings": [(1, 1, 1, 8, 4.0), (2, 1, 2, 6, 6.0), (3, 2, 1, 6, 6.0)],
    "innings_by_total": [(1, 1, 8, 4.0), (1, 2, 6, 6.0), (2, 1, 6, 6.0)],
    "typical_innings": [(1, 7.0, 8), (2, 6.0, 6)],
    "recorded_dismissals": [
        (1, 1, 1, 4, "n/a", None, 2, None),
        (1, 2, 3, 1, "lbw", None, 2, None),
    ],
    "home_wins": [
        (1, "Owls", "Foxes", "North", "runs", 2),
        (1, "Owls", "Foxes", "north ", "runs", 3),
    ],
    "delivery_runs": [
        *[(1, 1, 1, 1, 4, 4, 4)] * 2,
        (1, 1, 1, 4, 0, 0, 1),
        (1, 2, 3, 1, 6, 6, 6),
        (2, 1, 1, 1, 6, 6, 6),
        (None, 1, 7, 1, 90, 90, 90),
        (2, None, 16, 1, 80, 80, 80),
    ],
    "deliveries_with_match": [
        *[(1, 1, 1, 1, 4, 2024, "North"), (1, 1, 1, 1, 4, 2024, "north ")] * 2,
        (1, 2, 3, 1, 6, 2024, "North"),
        (1, 2, 3, 1, 6, 2024, "north "),
    ],
    "deliveries_with_appearance": [(1, 1, 1, 1, 1, 4, "Owls", 35)] * 2,
    "delivery_context": [
        (1, 1, 1, 1, "striker", 1, "a rao", "Owls", "Veteran", 2024, venue, 4)
        for venue in ("North", "North", "north ", "north ")
    ],
    "country_season_runs": [(None, 2024, 28)],
    "scoring_by_over": [
        (1, 14 / 3, 3, 3),
        (3, 6.0, 1, 1),
        (7, 90.0, 1, 1),
        (16, 80.0, 1, 1),
    ],
    "outcome_frequency": [("Decided", 3), (None, 1)],
    "team_boundaries": [(None, 2, 2)],
    "phase_scoring_export": [
        ("powerplay", 20, 4, 0),
        ("middle", 90, 1, 0),
        ("death", 80, 1, 0),
    ],
    "namesake_players": [("a rao", 1, 2, 98, 110), ("a rao", 3, 2, 12, 110)],
    "duplicate_player_candidates": [(1, 2, 2)],
    "join_loss_audit": [
        ("delivery_match", 7, 1, 2, 4, 8),
        ("striker_appearance", 7, 2, 2, 0, 3),
        ("bowler_appearance", 7, 1, 6, 0, 0),
        ("appearance_player", 2, 0, 0, 0, 2),
        ("appearance_match", 2, 1, 0, 1, 2),
        ("match_team", 4, 1, 1, 2, 4),
    ],
    "result_reconciliation": [
        (1, "runs", 2, 8, 6, 2, "agrees"),
        (1, "runs", 3, 8, 6, 2, "differs"),
        (3, "wickets", 10, None, None, None, "unchecked"),
    ],
    "delivery_gaps": [(1, 1, 0, 2), (1, 2, 2, 0)],
    "arrival_delays": [(date(2024, 5, 1), 3, 1, 1, 2, NOON + 25 * HOUR)],
    "conflicting_records": [
        ("match_info", "1", "venue_name", 2),
        ("match_info", "1", "win_margin", 2),
        ("team", "1", "league_name", 2),
    ],
    "name_variants": [("team", "OWLS", 1, "Owls"), ("venue", "north ", 1, "North")],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {
        "ball_by_ball": [make_delivery(**row, bowled_at=NOON) for row in DELIVERIES],
        "match_info": MATCHES,
        "player": PLAYERS,
        "player_match": APPEARANCES,
        "team": make_records(
            "team_id team_name league_name", (1, "Owls", "East"), (1, "Owls", None)
        ),
    }
    data_dir = write_archive(tmp_path_factory.mktemp("tiny"), tables)
    return lambda name, **options: QUERIES[name](spark, data_dir, **options)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name), EXPECTED[name])


def test_delivery_gaps_aggregates_before_shuffle(spark, tmp_path):
    full_innings = [(over, ball) for over in range(1, 21) for ball in range(1, 7)]
    positions = dict.fromkeys(range(50), full_innings)
    positions[1] = [
        pos
        for pos in full_innings
        if pos[0] != 7 and pos not in ((1, 1), (20, 5), (3, 6))
    ] * 2
    positions[2] = [
        (2, 2**31 - 1),
        (20, 2**31 - 1),
        (20, 65),
        (21, 3),
        (5, 0),
        (None, 9),
    ]
    deliveries = [
        make_delivery(match_id=match_id, over_id=over, ball_id=ball)
        for match_id, match_positions in positions.items()
        for over, ball in match_positions
    ]
    data_dir = write_archive(tmp_path, {"ball_by_ball": deliveries})

    with measured(spark, tmp_path / "log") as metrics:
        gaps = collect_tuples(QUERIES["delivery_gaps"](spark, data_dir))

    assert_same_rows(gaps, [(1, 1, 1, 2), (2, 1, 18, 2**32 - 5)])
    assert 0 < metrics.shuffled_rows < len(deliveries) / 10


def test_lbw_deliveries_filters_on_flag_and_includes_wides(run):
    assert collect_tuples(
        run("lbw_deliveries").select("ball_id", "wides", "out_type")
    ) == [(4, 1, "n/a")]


def test_regular_bowlers_min_balls_is_inclusive(run):
    assert collect_tuples(run("regular_bowlers", min_balls=6)) == [(2, 190 / 6)]
    assert collect_tuples(run("regular_bowlers", min_balls=7)) == []


def test_results_are_sorted_by_season_then_margin(run):
    assert collect_tuples(run("results_by_season").select("win_margin")) == [
        (None,),
        (10,),
        (3,),
        (2,),
    ]


def test_column_profile_counts_nulls_placeholders_and_most_frequent_value(run):
    profile = run("column_profile").filter(
        "column_name IN ('out_type', 'runs_scored', 'team_id')"
    )
    assert_same_rows(
        profile,
        [
            ("ball_by_ball", "out_type", 7, 5, 2, 1, 1),
            ("ball_by_ball", "runs_scored", 7, 1, 4, 0, 2),
            ("team", "team_id", 2, 0, 1, 0, 2),
        ],
    )
