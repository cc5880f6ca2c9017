WITH results AS (
    SELECT *
    FROM (SELECT DISTINCT match_id, team1, team2, match_winner, season_year FROM match_info)
    WHERE match_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY match_id) = 1 AND team1 <> team2
),
sides AS (
    SELECT *, team1 AS team, team2 AS opponent FROM results
    UNION ALL
    SELECT *, team2, team1 FROM results
),
scored AS (
    SELECT *, coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0) AS runs,
           wides = 0 AND noballs = 0 AS is_legal
    FROM ball_by_ball
    WHERE innings_no IN (1, 2)
),
rates AS (
    SELECT season_year, team,
           6 * sum(runs) FILTER (team_batting = team)
               / nullif(count(*) FILTER (team_batting = team AND is_legal), 0)
           - 6 * sum(runs) FILTER (team_bowling = team)
               / nullif(count(*) FILTER (team_bowling = team AND is_legal), 0) AS net_run_rate
    FROM sides JOIN scored USING (match_id)
    GROUP BY ALL
)
SELECT season_year, team, count(*) AS played, count(*) FILTER (match_winner = team) AS won,
       count(*) FILTER (match_winner = opponent) AS lost, played + won - lost AS points,
       any_value(net_run_rate) AS net_run_rate
FROM sides LEFT JOIN rates USING (season_year, team)
WHERE season_year IS NOT NULL
GROUP BY season_year, team
