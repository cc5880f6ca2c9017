WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
seasons AS (SELECT match_id, max(season_year) AS season_year FROM match_info GROUP BY ALL),
line_ups AS (
    SELECT match_id, player_id, min(player_team) AS team_name, max(age_as_on_match) AS age
    FROM player_match
    GROUP BY ALL
),
styles AS (
    SELECT player_id,
           min(if(batting_hand LIKE '%left%', 'Left-Handed', 'Right-Handed')) AS batting_style
    FROM player
    GROUP BY ALL
),
leagues AS (SELECT team_name, min(league_name) AS league_name FROM team GROUP BY ALL)
SELECT league_name, season_year, batting_style, count(*) AS balls,
       coalesce(sum(runs_scored), 0)::BIGINT AS runs,
       coalesce(sum(runs_scored) FILTER (age >= 35), 0)::BIGINT AS veteran_runs,
       count(*) FILTER (runs_scored::BIGINT + extra_runs > 6 OR bowler_wicket) AS high_impact_balls
FROM (SELECT *, striker AS player_id FROM legal)
JOIN line_ups USING (match_id, player_id)
JOIN seasons USING (match_id)
JOIN styles USING (player_id)
LEFT JOIN leagues USING (team_name)
GROUP BY ALL
