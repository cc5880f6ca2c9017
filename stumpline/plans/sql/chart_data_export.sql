WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
names AS (
    SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name
    FROM player
),
economy AS (
    SELECT player_name, avg(runs_scored) AS avg_runs_per_ball,
           count(*) FILTER (bowler_wicket IS NOT NULL) AS total_wickets
    FROM (SELECT *, bowler AS player_id FROM legal WHERE over_id <= 6)
    JOIN (SELECT match_id, player_id FROM player_match) USING (match_id, player_id)
    JOIN names USING (player_id)
    GROUP BY ALL
    ORDER BY avg_runs_per_ball NULLS LAST, total_wickets DESC, player_name NULLS LAST
    LIMIT 10
),
means AS (
    SELECT player_name, avg(runs_scored) AS avg_runs_in_wins, count(*) AS innings_played
    FROM (SELECT *, striker AS player_id FROM legal)
    JOIN (SELECT match_id, player_id, player_team FROM player_match) USING (match_id, player_id)
    JOIN (SELECT match_id, match_winner AS player_team FROM match_info)
        USING (match_id, player_team)
    JOIN names USING (player_id)
    GROUP BY ALL
    ORDER BY avg_runs_in_wins DESC NULLS LAST, player_name NULLS LAST
    LIMIT 10
),
scores AS (
    SELECT match_id, venue_name, sum(runs_scored) AS score
    FROM legal JOIN match_info USING (match_id)
    GROUP BY ALL
),
bars (chart, label, series, value) AS (
    SELECT 'most_economical_bowlers', player_name, NULL, avg_runs_per_ball FROM economy
    UNION ALL
    SELECT 'top_scorers_in_wins', player_name, NULL, avg_runs_in_wins FROM means
    UNION ALL
    SELECT 'toss_outcome_counts', toss_winner, if(toss_winner = match_winner, 'Won', 'Lost'),
           count(*)
    FROM match_info WHERE toss_name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'venue_scores', venue_name, NULL, sum(score) / count(score) FROM scores GROUP BY ALL
    UNION ALL
    SELECT 'dismissal_types', out_type, NULL, count(*) FROM legal GROUP BY ALL
    UNION ALL
    SELECT 'team_toss_performance', team1, NULL, count(*) FILTER (match_winner = team1)
    FROM match_info WHERE toss_winner = team1 GROUP BY ALL
)
SELECT chart,
       row_number() OVER (
           PARTITION BY chart
           ORDER BY if(chart = 'most_economical_bowlers', value, -value), label, series
       )::INT AS position,
       label, series, value
FROM bars
WHERE label IS NOT NULL AND value IS NOT NULL
