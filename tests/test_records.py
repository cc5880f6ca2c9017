"""Test batting, bowling, innings, season and team statistics against hand-computed results.

Each case has literal expected rows, and covers a null key, a duplicate, and a tie or boundary value.
"""

from datetime import date

import pytest

from stumpline.plans import analyses, batting, bowling, innings, seasons, teams
from stumpline.plans.curation import curate_player_seasons
from stumpline.sources import schemas
from tests.support import assert_same_rows, make_delivery, make_dataframe, make_records


def balls(spark, columns: str, *rows: tuple):
    return make_dataframe(
        spark,
        schemas.DELIVERY,
        [make_delivery(**row) for row in make_records(columns, *rows)],
    )


def matches(spark, columns: str, *rows: tuple):
    return make_dataframe(spark, schemas.MATCH, make_records(columns, *rows))


def players(spark, columns: str, *rows: tuple):
    return make_dataframe(spark, schemas.PLAYER, make_records(columns, *rows))


def appearances(spark, columns: str, *rows: tuple):
    return make_dataframe(spark, schemas.APPEARANCE, make_records(columns, *rows))


def date_in_may(day: int) -> date:
    return date(2024, 5, day)


def test_innings_totals_keep_null_groups_and_count_duplicates(spark):
    deliveries = balls(
        spark,
        "match_id innings_no runs_scored wides",
        *[(1, 1, 4, 0)] * 2,
        (1, 1, 1, 0),
        (1, 1, None, 0),
        (1, 1, 6, 1),
        (1, 1, 6, None),
        (1, 2, None, 0),
        (None, None, 2, 0),
    )
    expected = [(1, 1, 9, 3.0), (1, 2, None, None), (None, None, 2, 2.0)]
    assert_same_rows(analyses.innings_totals(deliveries), expected)


def test_preview_sorts_null_seasons_first_and_breaks_ties_by_name(spark):
    rows = [
        ("b", 2020, 5),
        (None, 2020, 5),
        ("a", 2020, 5),
        ("c", 2020, None),
        ("d", None, 1),
    ]
    records = make_records("player_name season_year total_runs", *rows)
    scorers = make_dataframe(
        spark, "player_name string, season_year int, total_runs long", records
    )
    assert_same_rows(
        analyses.season_scorers_preview(scorers, 4),
        [(1, "d", None, 1), (2, "a", 2020, 5), (3, "b", 2020, 5), (4, None, 2020, 5)],
    )


def test_batting_scorecards(spark):
    deliveries = balls(
        spark,
        "match_id striker runs_scored wides noballs player_out",
        *[(1, 1, 4, 0, 0, None)] * 2,
        (1, 1, 6, 0, 1, None),
        (1, 1, None, 0, 0, 2),
        (1, 2, 0, 1, 0, 3),
        (None, 1, 6, 0, 0, 1),
        (1, None, 6, 0, 0, None),
    )
    assert_same_rows(
        batting.batting_scorecards(deliveries),
        [(1, 1, 1, 14, 4, 2, 1, 350.0, False), (1, 1, 2, 0, 0, 0, 0, None, True)],
    )


def test_career_batting_at_fifty_and_hundred_thresholds(spark):
    deliveries = balls(
        spark,
        "match_id striker runs_scored player_out",
        (1, 1, 49, None),
        *[(2, 1, 25, 1)] * 2,
        (3, 1, 99, None),
        (4, 1, 100, None),
        (5, 2, 0, 1),
        (None, 1, 500, 1),
    )
    player_names = players(
        spark, "player_id player_name", (1, "Rao"), (1, "A Rao"), (None, "Nobody")
    )
    assert_same_rows(
        batting.career_batting(deliveries, player_names),
        [(1, "A Rao", 4, 298, 100, 2, 1, 2, 149.0), (2, None, 1, 0, 0, 0, 0, 0, None)],
    )


def test_batter_form_orders_same_day_matches_by_id(spark):
    scores = [(1, 10), *[(2, 10)] * 2, (3, 60), (4, 1), (5, 99), (None, 99)]
    match_dates = [
        (1, date_in_may(1)),
        (1, date_in_may(2)),
        (3, date_in_may(5)),
        (2, date_in_may(5)),
        (4, date_in_may(9)),
        (5, None),
    ]
    deliveries = balls(spark, "match_id runs_scored", *scores)
    actual = batting.batter_form(
        deliveries, matches(spark, "match_id match_date", *match_dates), 2
    )
    assert_same_rows(
        actual,
        [
            (1, 1, date_in_may(2), 1, 10, 10, None, None),
            (1, 2, date_in_may(5), 2, 20, 30, 10.0, 3),
            (1, 3, date_in_may(5), 3, 60, 90, 15.0, 0),
            (1, 4, date_in_may(9), 4, 1, 91, 40.0, 4),
        ],
    )


def test_matchups_compare_with_all_other_bowlers(spark):
    deliveries = balls(
        spark,
        "match_id striker bowler runs_scored bowler_wicket",
        *[(1, 1, 8, 3, False)] * 2,
        (None, 1, 8, 0, True),
        (2, 1, 9, 1, None),
        (2, 1, None, 6, False),
        (2, 2, 9, None, False),
    )
    assert_same_rows(
        batting.batter_bowler_matchups(deliveries),
        [
            (1, 8, 3, 1, 1, 1, 6, 200.0, 100.0),
            (1, 9, 1, 1, 0, 0, 1, 100.0, 200.0),
            (2, 9, 1, 1, 0, 0, 0, 0.0, None),
        ],
    )


def test_veteran_age_starts_at_35_and_duplicate_appearances_count_twice(spark):
    actual = batting.veteran_performance(
        balls(spark, "striker runs_scored", (1, 7), (1, None), (2, 6), (None, 4)),
        appearances(
            spark, "match_id player_id age_as_on_match", *[(1, 1, 35)] * 2, (1, 2, 34)
        ),
        players(spark, "player_id batting_hand", (1, "left-hand bat"), (2, None)),
    )
    assert_same_rows(
        actual,
        [
            (None, "Veteran", "Left-Handed", 1, 4, 7.0, 2),
            (None, "Non-Veteran", "Right-Handed", 1, 1, 6.0, 0),
        ],
    )


def test_maiden_requires_six_legal_balls_and_non_null_over(spark):
    deliveries = balls(
        spark,
        "over_id bowler runs_scored extra_runs wides bowler_wicket",
        *[(1, 2, 0, 1, 0, False)] * 6,
        *[(2, 2, 0, 0, 0, False)] * 5,
        *[(None, 2, 0, 0, 0, False)] * 6,
        (3, 2, 4, 0, 0, False),
        (3, 2, 0, 2, 2, True),
        (3, None, 6, 0, 0, True),
    )
    assert_same_rows(
        bowling.bowling_scorecards(deliveries), [(1, 1, 2, 18, 1, 6, 1, 2.0)]
    )


def test_bowlers_with_equal_economy_share_rank(spark):
    rows = [
        (6, 1, 1),
        (1, 2, 1),
        (6, 3, 2),
        (7, 1, 0),
        (16, 1, 4),
        (None, 1, 0),
        (1, None, 0),
    ]
    deliveries = balls(spark, "over_id bowler runs_scored", *rows, *rows, (15, 4, 0))
    assert_same_rows(
        bowling.phase_bowling(deliveries, min_balls=2),
        [
            ("powerplay", 1, 2, 2, 0, 6.0, 1),
            ("powerplay", 2, 2, 2, 0, 6.0, 1),
            ("powerplay", 3, 2, 4, 0, 12.0, 3),
            ("middle", 1, 2, 0, 0, 0.0, 1),
            ("death", 1, 2, 8, 0, 24.0, 1),
        ],
    )


def test_dismissal_mix_by_skill(spark):
    wickets = [
        *[(1, " Caught", True)] * 2,
        (1, None, True),
        (None, "lbw", True),
        (1, "lbw", False),
    ]
    actual = bowling.dismissal_mix_by_skill(
        balls(spark, "bowler out_type bowler_wicket", *wickets),
        players(spark, "player_id bowling_skill", (1, "Spin"), (1, "Fast")),
    )
    assert_same_rows(
        actual, [("Fast", 3, 2, 0, 0, 0, 1), ("unknown", 1, 0, 0, 1, 0, 0)]
    )


@pytest.fixture
def short_match(spark):
    return balls(
        spark,
        "innings_no over_id ball_id striker non_striker runs_scored extra_runs wides player_out",
        *[(1, 1, 1, 1, 2, 2, 0, 0, None)] * 2,
        (1, 1, 2, 1, 2, 0, 0, 0, 1),
        (1, 2, 1, 3, 2, None, 1, 1, None),
        (1, None, 1, 3, 2, 1, 0, 0, None),
        (2, 1, 1, 7, 8, 6, 0, 0, 8),
        (2, 1, 2, 7, 9, 1, 0, 0, None),
    )


def test_over_progression(short_match):
    assert_same_rows(
        innings.over_progression(short_match),
        [
            (1, 1, 1, 4, 1, 4, 1, 8.0),
            (1, 1, 2, 1, 0, 5, 1, 10.0),
            (1, 2, 1, 7, 1, 7, 1, 21.0),
        ],
    )


def test_dismissal_is_assigned_to_the_partnership_it_ends(short_match):
    assert_same_rows(
        innings.partnerships(short_match),
        [
            (1, 1, 1, 1, 2, 4, 3, False),
            (1, 1, 2, 2, 3, 1, 0, True),
            (1, 2, 1, 7, 8, 6, 1, False),
            (1, 2, 2, 7, 9, 1, 1, True),
        ],
    )


def test_completed_chase_has_null_required_rate(short_match):
    assert_same_rows(
        innings.chase_progress(short_match),
        [(1, 1, 1, 7, 1, 119, 1, 6 / 119), (1, 1, 2, 7, 0, 118, 1, None)],
    )


def test_season_leaders_include_ties_at_rank_cutoff(spark):
    deliveries = balls(
        spark,
        "match_id striker runs_scored bowler_wicket out_type fielder",
        *[(1, 1, 3, False, None, None)] * 2,
        (1, 3, 6, False, "run out", 8),
        (1, 4, 5, True, "Caught ", 9),
        (1, None, 50, None, "caught", None),
        (2, 5, 50, True, None, None),
    )
    match_seasons = matches(
        spark, "match_id season_year", (1, 2020), (1, 2021), (2, None)
    )
    assert_same_rows(
        seasons.season_leaders(deliveries, match_seasons, places=1),
        [
            (2021, "runs", 1, 6, 1),
            (2021, "runs", 3, 6, 1),
            (2021, "wickets", 2, 1, 1),
            (2021, "catches", 9, 1, 1),
        ],
    )
    assert_same_rows(
        seasons.fielding_records(deliveries, match_seasons),
        [(2021, 8, 0, 0, 1), (2021, 9, 1, 0, 0)],
    )


def test_rollup_distinguishes_null_venue_from_subtotal(spark):
    actual = seasons.scoring_rollup(
        balls(spark, "match_id runs_scored", (1, 4), (2, 5), (None, 6)),
        matches(
            spark,
            "match_id season_year venue_name",
            *[(1, 2020, "A")] * 2,
            (2, 2020, None),
        ),
    )
    assert_same_rows(
        actual,
        [
            (3, 2020, None, "A", 2, 1, 8, 2, 0),
            (3, 2020, None, None, 1, 1, 5, 0, 0),
            (2, 2020, None, None, 3, 2, 13, 2, 0),
            (1, 2020, None, None, 3, 2, 13, 2, 0),
            (0, None, None, None, 3, 2, 13, 2, 0),
        ],
    )


def test_toss_decisions_deduplicate_matches(spark):
    tosses = matches(
        spark,
        "match_id venue_name toss_name toss_winner match_winner",
        (1, "North", "bat", "Owls", "Owls"),
        (1, "North", " BAT", "Owls", "Owls"),
        (2, "South", "bat", "Owls", "Foxes"),
        (3, "South", "bat", "Owls", None),
        (None, "South", "field", "Owls", "Owls"),
    )
    assert_same_rows(
        seasons.toss_decision_by_venue(tosses, z=1),
        [
            ("North", "bat", 1, 1, 1.0, 0.5, 1.0, 0.5),
            ("South", "bat", 1, 0, 0.0, 0.0, 0.5, 0.5),
        ],
    )


def test_margin_calendar_fills_missing_months_and_uses_12_month_window(spark):
    match_results = matches(
        spark,
        "match_date win_margin toss_winner match_winner",
        *[(date(2023, 1, 31), 100, "Owls", "Owls")] * 2,
        (date(2024, 1, 1), 50, None, None),
        (None, 1, "Owls", "Owls"),
    )
    empty_months = [(2023, month, 0, 0, 0, 0, 0, 1.0) for month in range(2, 13)]
    assert_same_rows(
        seasons.margin_calendar(match_results),
        [(2023, 1, 2, 2, 0, 0, 2, 1.0), *empty_months, (2024, 1, 1, 0, 1, 0, 0, 0.0)],
    )


@pytest.fixture
def rivalry(spark):
    """Four valid matches (A win, no result, A win, B win), plus conflicting and null-ID rows."""
    return matches(
        spark,
        "match_id team1 team2 match_winner match_date season_year",
        *[(1, "A", "B", "A", date_in_may(1), 2024)] * 2,
        (2, "B", "A", None, date_in_may(2), 2024),
        (3, "B", "A", "A", date_in_may(3), 2024),
        (4, "A", "B", "B", date_in_may(3), 2024),
        (5, "A", "B", "A", date_in_may(9), 2024),
        (5, "A", "B", "B", date_in_may(9), 2024),
        (None, "A", "B", "A", date_in_may(9), 2024),
    )


def test_standings_exclude_super_overs_from_run_rate(spark, rivalry):
    columns = "innings_no team_batting team_bowling runs_scored"
    deliveries = balls(
        spark, columns, (1, "A", "B", 4), (2, "B", "A", 1), (3, "B", "A", 6)
    )
    assert_same_rows(
        teams.season_standings(rivalry, deliveries),
        [(2024, "A", 4, 2, 1, 5, 18.0), (2024, "B", 4, 1, 2, 3, -18.0)],
    )


def test_head_to_head(rivalry):
    assert_same_rows(
        teams.head_to_head(rivalry), [("A", "B", 4, 2, 1, 1, date_in_may(3))]
    )


def test_longest_win_streak_breaks_ties_by_earliest_start(rivalry):
    assert_same_rows(
        teams.team_win_streaks(rivalry),
        [
            ("A", 4, 1, date_in_may(1), date_in_may(1), 0),
            ("B", 4, 1, date_in_may(3), date_in_may(3), 1),
        ],
    )


def test_rejoining_team_starts_new_spell(spark, rivalry):
    rows = [*[(7, 1, "A")] * 2, (7, 2, "A"), (7, 3, "B"), (7, 4, "A")]
    rows += [(7, 5, None), (None, 1, "A")]
    player_appearances = appearances(spark, "player_id match_id player_team", *rows)
    assert_same_rows(
        teams.player_team_spells(player_appearances, rivalry),
        [
            (7, 1, "A", date_in_may(1), date_in_may(2), 2, False),
            (7, 2, "B", date_in_may(3), date_in_may(3), 1, False),
            (7, 3, "A", date_in_may(3), date_in_may(3), 1, True),
        ],
    )


def test_curation_applies_corrections_before_validation(spark, tmp_path):
    scores = [(1, 1), (1, 4), (2, -1), (3, 6), (4, 6), (None, 6)]
    deliveries = balls(spark, "ball_id runs_scored", *scores)
    corrections = make_records(
        "correction_id change_type ball_id runs_scored noballs",
        *[(1, "upsert", 2, 2, 1)] * 2,
        (2, "upsert", 3, -6, 0),
        (3, "DELETE", 4, None, None),
        (4, "query", 1, 0, 0),
        (5, "delete", None, 0, 0),
    )
    actual = curate_player_seasons(
        deliveries,
        make_dataframe(
            spark,
            schemas.CORRECTION,
            [make_delivery(**correction) for correction in corrections],
        ),
        matches(spark, "match_id", (1,)),
        players(spark, "player_id", (1,), (2,)),
        str(tmp_path),
    )
    assert_same_rows(actual, [(None, 1, 1, 6, 2, 0, 0, 0), (None, 2, 1, 0, 0, 1, 7, 0)])
    rejected_corrections = spark.read.parquet(f"{tmp_path}/unusable_corrections/*")
    assert_same_rows(
        rejected_corrections.select("correction_id", "reason"),
        [(4, "unknown_change"), (5, "missing_key")],
    )
