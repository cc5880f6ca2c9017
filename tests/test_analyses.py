"""Test data preparation and standard analyses, including quirks, against hand-computed results."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from stumpline.operators import prepare
from stumpline.operators.regression import (
    add_arithmetic_columns,
    add_fitted_line,
    linear_fit,
)
from stumpline.plans import analyses, charts, views
from stumpline.sources import schemas
from stumpline.sources.archive import Tables
from stumpline.sources.export import ExportTooLargeError, export_pandas
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_dataframe,
    make_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def tables(spark) -> Tables:
    base_rows = make_records(
        "ball_id match_id innings_no over_id striker bowler runs_scored",
        (1, 1, 1, 1, 1, 3, 4),
        (2, 1, 1, 1, 1, 3, 6),
        (3, 1, 1, 6, 1, 3, 6),
        (4, 1, 1, 7, 1, 3, 0),
        (5, 1, 2, 6, 3, 1, 2),
        (6, 2, 1, 1, 2, 3, 1),
        (7, 2, 1, 2, 2, 3, 0),
        (8, 2, 2, 1, 3, 2, 3),
        (9, 2, 2, 2, 3, 2, None),
        (10, 3, 1, 1, 1, 3, 2),
        (11, 3, 1, 2, 9, 3, 4),
        (12, 3, 1, 3, 1, 3, 1),
    )
    overrides = {
        3: {"extra_runs": 1, "noballs": 1},
        4: {"lbw": True, "bowler_wicket": True, "out_type": "lbw"},
        5: {"extra_runs": 5, "bowler_wicket": None},
        7: {"extra_runs": 1, "wides": 1, "bowler_wicket": True, "out_type": "stumped"},
        9: {"out_type": "n/a"},
        11: {"out_type": "n/a"},
        12: {"wides": None, "lbw": None},
    }
    matches = make_records(
        "match_id team1 match_date season_year venue_name toss_winner match_winner toss_name"
        " win_margin",
        (1, "Owls", date(2016, 2, 29), 2016, "North", "Owls", "Owls", "bat", 100),
        (2, "Owls", date(2017, 4, 1), 2017, "North", "Foxes", "Foxes", "field", 50),
        (3, "Foxes", date(2018, 1, 2), 2017, "South", "Foxes", None, "field", None),
        (4, "Owls", None, 2017, "East", "Owls", "Foxes", None, 49),
        (5, "Foxes", date(2017, 5, 5), 2017, "East", "Owls", "Foxes", "bat", 99),
    )
    players = make_records(
        "player_id player_name batting_hand bowling_skill",
        (1, "A. Rao", "Left-hand bat", None),
        (2, "A Rao", "left-hand bat", "N/A"),
        (3, "Zoë O'Dell", None, "Fast"),
    )
    appearances = make_records(
        "match_id player_id player_team season_year age_as_on_match",
        (1, 1, "Owls", 2016, 35),
        (1, 3, "Foxes", 2016, 34),
        (2, 2, "Owls", 2017, None),
        (2, 3, "Foxes", 2017, 35),
        (3, 1, "Owls", 2017, 36),
        (3, 3, "Foxes", None, 36),
    )
    deliveries = [
        make_delivery(**row, **overrides.get(row["ball_id"], {})) for row in base_rows
    ]
    return Tables(
        make_dataframe(spark, schemas.DELIVERY, deliveries),
        make_dataframe(spark, schemas.MATCH, matches),
        make_dataframe(spark, schemas.PLAYER, players),
        make_dataframe(spark, schemas.APPEARANCE, appearances),
        make_dataframe(spark, schemas.TEAM, [{"team_name": "Owls"}]),
    )


def test_running_total_includes_whole_over_and_six_alone_is_not_high_impact(tables):
    prepared = (
        prepare.prepare_deliveries(tables.deliveries).orderBy("ball_id").toPandas()
    )
    assert list(prepared.ball_id) == [1, 2, 4, 5, 6, 8, 9, 10, 11]
    assert list(prepared.running_total_runs) == [10, 10, 10, 2, 1, 3, 3, 2, 6]
    assert list(prepared.ball_id[prepared.high_impact]) == [4, 5]


def test_null_match_values_get_fallback_label(tables):
    assert [
        row[-5:] for row in collect_tuples(prepare.prepare_matches(tables.matches))
    ] == [
        (2016, 2, 29, "High", "Yes"),
        (2017, 4, 1, "Medium", "Yes"),
        (2018, 1, 2, "Low", "No"),
        (None, None, None, "Low", "No"),
        (2017, 5, 5, "Medium", "No"),
    ]


def test_batting_style_is_case_sensitive_by_default(tables):
    prepared = prepare.prepare_players(tables.players).drop(
        "player_id", "dob", "country_name"
    )
    assert collect_tuples(prepared) == [
        ("a rao", "Left-hand bat", "unknown", "Right-Handed"),
        ("a rao", "left-hand bat", "N/A", "Left-Handed"),
        ("zo odell", "unknown", "Fast", "Right-Handed"),
    ]
    case_insensitive_df = prepare.classify_batting_style(
        tables.players, ignore_case=True
    )
    assert [row[-1] for row in collect_tuples(case_insensitive_df)] == [
        "Left-Handed",
        "Left-Handed",
        "Right-Handed",
    ]


def test_years_since_debut_uses_season_year_of_each_row(spark, tables):
    prepared = collect_tuples(
        prepare.prepare_appearances(tables.appearances, date(2020, 1, 1))
    )
    assert [row[-1] for row in prepared] == [4, 4, 3, 3, 3, None]
    assert [row[-2] == "Veteran" for row in prepared] == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    current_year = spark.sql("SELECT year(current_date())").first()[0]
    assert (
        collect_tuples(prepare.add_years_since_season(tables.appearances))[0][-1]
        == current_year - 2016
    )


def test_prepare_tables_is_idempotent(tables):
    once = prepare.prepare_tables(tables)
    twice = prepare.prepare_tables(once)
    for name, df in vars(once).items():
        assert_same_rows(getattr(twice, name).select(*df.columns), collect_tuples(df))


def test_season_scorers_group_by_name_and_drop_unmatched_strikers(tables):
    t = tables
    scorers = analyses.season_run_scorers(
        t.deliveries, t.matches, t.appearances, t.players
    )
    assert collect_tuples(scorers) == [
        ("a rao", 2016, 10),
        ("zo odell", 2016, 2),
        ("a rao", 2017, 3),
        ("zo odell", 2017, 3),
    ]


def test_powerplay_wickets_count_non_null_flags_by_default(tables):
    def collect_economy(**options):
        t = tables
        return collect_tuples(
            analyses.powerplay_economy(
                t.deliveries, t.appearances, t.players, **options
            )
        )

    assert collect_economy() == [("a rao", 2.5, 2), ("zo odell", 3.4, 5)]
    assert collect_economy(last_over=7, min_balls=4, true_wickets=True) == [
        ("zo odell", 17 / 6, 1)
    ]


def test_innings_played_counts_deliveries(tables):
    t = tables
    avg_runs_df = analyses.runs_in_wins(
        t.deliveries, t.matches, t.appearances, t.players
    )
    assert collect_tuples(avg_runs_df) == [("zo odell", 3.0, 2), ("a rao", 10 / 3, 3)]
    assert collect_tuples(analyses.top_scorers_in_wins(avg_runs_df, 1)) == [
        (1, "a rao", 10 / 3, 3)
    ]


def test_toss_impact_treats_null_match_winner_as_loss(tables):
    outcomes = analyses.toss_impact(tables.matches).select("match_id", "match_outcome")
    assert collect_tuples(outcomes) == [
        (1, "Won"),
        (2, "Won"),
        (3, "Lost"),
        (5, "Lost"),
    ]


def test_toss_performance_counts_only_tosses_won_by_team1(tables):
    expected = [("Owls", 2, 1), ("Foxes", 1, 0)]
    assert collect_tuples(analyses.team_toss_performance(tables.matches)) == expected


def test_venue_scores_sum_both_innings_excluding_extras(tables):
    expected = [("North", 8.0, 12), ("South", 6.0, 6)]
    assert (
        collect_tuples(analyses.venue_scores(tables.deliveries, tables.matches))
        == expected
    )


def test_dismissal_types_include_placeholders_and_exclude_stumpings_off_wides(tables):
    assert collect_tuples(analyses.dismissal_types(tables.deliveries)) == [
        ("n/a", 2),
        ("lbw", 1),
    ]


def test_registered_views_replace_existing_views_and_are_queryable(spark, tables):
    views.register_views(tables)
    views.register_views(prepare.prepare_tables(tables))
    result_df = spark.sql("""
        SELECT win_margin_category, max(running_total_runs)
        FROM ball_by_ball JOIN match USING (match_id) GROUP BY 1 ORDER BY 2
        """)
    assert collect_tuples(result_df) == [("Medium", 3), ("Low", 6), ("High", 10)]


def test_chart_export_includes_all_rows_in_bar_order(tables):
    exported = {}
    bars = charts.deliver_charts(tables, exported.__setitem__)

    assert list(exported) == list(charts.CHARTS)
    assert sum(map(len, exported.values())) == bars.count() == 14
    assert list(exported["most_economical_bowlers"].value) == [2.5, 3.4]
    assert list(exported["venue_scores"].label) == ["North", "South"]
    assert list(exported["toss_outcome_counts"].series) == [
        "Lost",
        "Won",
        "Lost",
        "Won",
    ]
    with pytest.raises(ExportTooLargeError):
        export_pandas(bars, max_rows=13)


def test_large_chart_is_exported_in_batches(spark, tables):
    extra_matches = spark.range(100_002).selectExpr(
        "string(id) AS team1", "string(id) AS toss_winner"
    )
    matches = tables.matches.union(schemas.padded(extra_matches, schemas.MATCH))
    batches = defaultdict(list)

    charts.deliver_charts(
        replace(tables, matches=matches),
        lambda chart, bars: batches[chart].append(bars),
    )

    large_chart_batches = batches.pop("team_toss_performance")
    assert [len(batch) for batch in large_chart_batches] == [100_000, 4]
    assert [
        position for batch in large_chart_batches for position in batch.position
    ] == list(range(1, 100_005))
    assert [len(batch) for (batch,) in batches.values()] == [2, 4, 2, 2, 2]


def test_arithmetic_truncates_division_and_handles_edge_cases(spark):
    int_min = -(2**31)
    operands = make_records(
        "a b", (-7, 2), (7, -2), (9, 0), (int_min, -1), (None, 1), (4, None)
    )
    result_df = add_arithmetic_columns(
        make_dataframe(spark, "a int, b int", operands), "a", "b"
    )
    assert [row[2:] for row in collect_tuples(result_df)] == [
        (-5, -9, -14, -3, -1, None, 49.0),
        (5, 9, -14, -3, 1, 7**0.5, 49.0),
        (9, 9, 0, None, None, 3.0, 81.0),
        (int_min - 1, int_min + 1, -int_min, -int_min, 0, None, float(int_min) ** 2),
        (None,) * 7,
        (None,) * 5 + (2.0, 16.0),
    ]


@pytest.mark.parametrize(
    ("points", "fit", "equation"),
    [
        ([(1, 9), (2, 7), (3, 5), (4, None)], (3, 11.0, -2.0), "y = 11 + -2 x"),
        ([(0, 100), (2, 99), (None, 5)], (2, 100.0, -0.5), "y = 100 + -0.5 x"),
        ([(0, 0), (3, 1)], (2, 0.0, 1 / 3), "y = 0 + 0.33 x"),
        ([(0, 10**8), (1000, 10**8 - 1)], (2, 1e8, -0.001), "y = 100000000 + 0 x"),
        ([(1, 9), (1, 7), (2, None)], (2, None, None), None),
    ],
)
def test_linear_fit_and_equation_label(spark, points, fit, equation):
    df = make_dataframe(spark, "x bigint, y bigint", make_records("x y", *points))
    assert_same_rows(linear_fit(df, "x", "y"), [fit])
    assert [row[-1] for row in collect_tuples(add_fitted_line(df, "x", "y"))] == [
        equation
    ] * len(points)
