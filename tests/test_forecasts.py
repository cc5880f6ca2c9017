"""Test forecasts for held-out accuracy and leakage of future data."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.models import forecasts, winners
from stumpline.sources import schemas
from stumpline.sources.archive import Archive
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    make_dataframe,
    collect_tuples,
)

SCORED_CTE = """
WITH scored AS (
    SELECT *, coalesce(runs_scored, 0) + coalesce(extra_runs, 0) AS runs,
           EXISTS (FROM match_info AS m WHERE m.match_id = b.match_id AND season_year >= 2023)
               AS held_out
    FROM ball_by_ball AS b
    WHERE match_id IS NOT NULL
)
"""
FACTS_SQL = {
    winners.match_winner_forecast_query: """
        WITH games AS (
            SELECT match_id, min(match_date) AS day, min(team1) AS home, min(team2) AS away,
                   min(match_winner) AS winner,
                   count_if(season_year >= 2023) > 0 IS TRUE AS held_out
            FROM match_info WHERE match_id IS NOT NULL GROUP BY match_id
            HAVING count(DISTINCT (match_date, team1, team2, match_winner)) = 1
               AND day IS NOT NULL AND home <> away AND winner IN (home, away)
        )
        SELECT g.match_id, g.day AS match_date, g.home AS team1, g.away AS team2,
               count(*) FILTER (g.home IN (e.home, e.away)) AS team1_games,
               count(*) FILTER (g.home = e.winner) AS team1_wins,
               count(*) FILTER (g.away IN (e.home, e.away)) AS team2_games,
               count(*) FILTER (g.away = e.winner) AS team2_wins,
               g.winner = g.home AS team1_won, g.held_out
        FROM games g LEFT JOIN games e ON e.day < g.day
        GROUP BY ALL
    """,
    forecasts.chase_win_probability_query: f"""{SCORED_CTE},
        firsts AS (SELECT match_id, sum(runs) AS total FROM scored WHERE innings_no = 1 GROUP BY 1)
        SELECT DISTINCT match_id, over_id,
               (total + 1 - sum(runs) OVER (PARTITION BY match_id ORDER BY over_id NULLS LAST))
                   ::BIGINT AS runs_needed,
               sum(runs) OVER (PARTITION BY match_id) > total AS won, held_out
        FROM scored JOIN firsts USING (match_id)
        WHERE innings_no = 2
        QUALIFY over_id IS NOT NULL
    """,
    forecasts.innings_score_forecast_query: f"""{SCORED_CTE}
        SELECT match_id, (sum(runs) FILTER (over_id <= 10))::BIGINT AS runs_at_ten,
               count(player_out) FILTER (over_id <= 10) AS wickets_at_ten,
               sum(runs)::BIGINT AS final_runs, held_out
        FROM scored
        WHERE innings_no = 1
        GROUP BY ALL
        HAVING min(over_id) <= 10 AND max(over_id) > 10
    """,
    forecasts.wicket_probability_query: f"""{SCORED_CTE}
        FROM (
            SELECT match_id, innings_no, over_id, ball_id, striker, bowler, bowler_wicket, held_out
            FROM scored
            WHERE wides = 0 AND noballs = 0
        )
        WHERE COLUMNS(*) IS NOT NULL
    """,
}


@pytest.fixture
def large(spark, data_root: Path) -> Archive:
    return Archive(spark, str(data_root / "sf0.1"))


def split(forecast, label_col: str, prediction_col: str):
    """Return the held-out labels, held-out predictions and mean training label."""
    df = forecast.predictions.select(
        F.col(label_col).cast("double"), prediction_col, "held_out"
    )
    labels, predictions, held_out = (
        column.to_numpy() for column in df.toArrow().columns
    )
    return labels[held_out], predictions[held_out], labels[~held_out].mean()


def assert_evaluation_errors(
    forecast, model_error: float, baseline_error: float
) -> None:
    assert forecast.evaluation.model_error == pytest.approx(model_error)
    assert forecast.evaluation.baseline_error == pytest.approx(baseline_error)


@pytest.mark.parametrize("archive", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("query", FACTS_SQL)
def test_rows_match_reference_sql_and_have_valid_predictions(
    spark, request, query, archive
):
    if archive == "messy_dir":
        request.getfixturevalue("as_on_a_cluster")
    data_dir = request.getfixturevalue(archive)
    result = query(spark, data_dir)
    *fact_cols, prediction_col = result.columns

    assert_matches_sql(result.select(*fact_cols), FACTS_SQL[query], data_dir)
    for (value,) in collect_tuples(result.select(prediction_col)):
        assert math.isfinite(value) and (
            prediction_col == "forecast" or 0 <= value <= 1
        )


def test_chase_model_outperforms_baseline(large):
    forecast = forecasts.chase_win_probability(large.deliveries, large.matches)
    labels, probs, base_rate = split(forecast, "won", "probability")
    error = np.mean((labels - probs) ** 2)
    baseline = np.mean((labels - base_rate) ** 2)
    assert error <= 0.6 * baseline
    assert_evaluation_errors(forecast, error, baseline)


def test_score_forecast_outperforms_baseline(large):
    forecast = forecasts.innings_score_forecast(large.deliveries, large.matches)
    labels, predictions, train_mean = split(forecast, "final_runs", "forecast")
    error, baseline = (
        np.sqrt(np.mean((labels - pred) ** 2)) for pred in (predictions, train_mean)
    )
    assert error <= 0.6 * baseline
    assert_evaluation_errors(forecast, error, baseline)


def test_wicket_model_outperforms_baseline_and_is_calibrated(large):
    forecast = forecasts.wicket_probability(large.deliveries, large.matches)
    labels, probs, base_rate = split(forecast, "bowler_wicket", "probability")
    loss, baseline = (
        -np.mean(np.log(np.where(labels, p, 1 - p))) for p in (probs, base_rate)
    )
    assert loss <= 0.97 * baseline
    assert probs.mean() == pytest.approx(labels.mean(), rel=0.1)
    assert 0 < probs.min() and probs.max() < 1
    assert_evaluation_errors(forecast, loss, baseline)


@pytest.mark.parametrize(
    ("model", "innings_no", "columns", "last_over"),
    [
        (
            forecasts.chase_win_probability,
            2,
            ["match_id", "over_id", "probability"],
            10,
        ),
        (forecasts.innings_score_forecast, 1, ["match_id", "forecast"], None),
        (
            forecasts.wicket_probability,
            2,
            ["match_id", "over_id", "striker", "probability"],
            11,
        ),
    ],
)
def test_future_held_out_data_does_not_leak_into_predictions(
    spark, sample_dir, model, innings_no, columns, last_over
):
    archive = Archive(spark, sample_dir)
    held_out_ids = [
        row[0]
        for row in collect_tuples(
            archive.matches.filter("season_year > 2022")[["match_id"]]
        )
    ]
    is_after_cutoff = (F.col("innings_no") == innings_no) & (F.col("over_id") > 10)
    is_future = F.col("match_id").isin(held_out_ids) & is_after_cutoff
    overrides = {
        "runs_scored": 6,
        "bowler_wicket": ~F.col("bowler_wicket"),
        "player_out": 1,
    }
    perturbed = archive.deliveries.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    without_results = archive.matches.select("match_id", "season_year")

    def predict_up_to_cutoff(deliveries, matches):
        df = model(deliveries, matches).predictions.select(*columns)
        return collect_tuples(
            df.filter(F.col("over_id") <= last_over) if last_over else df
        )

    assert_same_rows(
        predict_up_to_cutoff(perturbed, without_results),
        predict_up_to_cutoff(archive.deliveries, archive.matches),
    )


@pytest.mark.parametrize("season", [2020, 2024])
@pytest.mark.parametrize("matches", [1, 2])
def test_models_handle_minimal_training_data(spark, season, matches):
    rows = [
        make_delivery(
            match_id=match, innings_no=innings, over_id=over, runs_scored=runs
        )
        for match in range(matches)
        for innings, over, runs in (
            (1, 1, 4),
            (1, 12, match),
            (2, 1, 1),
            (2, 2, 6 * match),
        )
    ]
    deliveries = make_dataframe(spark, schemas.DELIVERY, rows)
    seasons = make_dataframe(
        spark, schemas.MATCH, [{"match_id": 0, "season_year": season}]
    )
    for model in (
        forecasts.chase_win_probability,
        forecasts.innings_score_forecast,
        forecasts.wicket_probability,
    ):
        predictions = [
            row[-1] for row in collect_tuples(model(deliveries, seasons).predictions)
        ]
        assert predictions and all(map(math.isfinite, predictions))


def test_accuracy_report_shows_each_model_outperforming_baseline(spark, sample_dir):
    report = forecasts.forecast_accuracy_query(spark, sample_dir).collect()
    assert len({row.model for row in report}) == 4
    assert all(0 < row.model_error < row.baseline_error for row in report)


def test_winner_model_outperforms_baseline(large):
    forecast = winners.match_winner_forecast(large.matches)
    labels, probs, base_rate = split(forecast, "team1_won", "probability")
    error = np.mean((labels - probs) ** 2)
    baseline = np.mean((labels - base_rate) ** 2)
    assert error <= 0.9 * baseline
    assert_evaluation_errors(forecast, error, baseline)


def test_same_day_and_later_results_do_not_leak_into_winner_forecast(spark, sample_dir):
    matches = Archive(spark, sample_dir).matches.filter("season_year IS NOT NULL")
    (cutoff_date,) = (
        matches.filter("season_year = 2024").agg(F.mode("match_date")).first()
    )
    winner = F.col("match_winner")
    home = F.col("team1")
    away = F.col("team2")
    loser = F.when(winner == home, away).when(winner == away, home).otherwise(winner)
    is_future = (F.col("match_date") >= cutoff_date) & (F.col("season_year") >= 2023)
    perturbed = matches.withColumn(
        "match_winner", F.when(is_future, loser).otherwise(winner)
    )

    def predict_up_to_cutoff(matches_df):
        df = winners.match_winner_forecast(matches_df).predictions.filter(
            F.col("match_date") <= cutoff_date
        )
        return collect_tuples(df.select("match_id", "probability"))

    assert_same_rows(predict_up_to_cutoff(perturbed), predict_up_to_cutoff(matches))


def test_score_forecast_trains_on_very_high_scoring_innings(spark):
    rows = [
        make_delivery(match_id=match, over_id=over, runs_scored=300 + 100 * match)
        for match in range(3)
        for over in (1, 11)
    ]
    forecast = forecasts.innings_score_forecast(
        make_dataframe(spark, schemas.DELIVERY, rows),
        make_dataframe(spark, schemas.MATCH, []),
    )
    predictions = sorted(row.forecast for row in forecast.predictions.collect())
    assert predictions == pytest.approx([600, 800, 1_000], abs=1)
