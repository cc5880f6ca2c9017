WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
names AS (
    SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name
    FROM player
)
SELECT player_name, season_year, sum(runs_scored)::BIGINT AS total_runs
FROM (SELECT *, striker AS player_id FROM legal)
JOIN (SELECT match_id, player_id FROM player_match) USING (match_id, player_id)
JOIN names USING (player_id)
JOIN match_info USING (match_id)
GROUP BY ALL
