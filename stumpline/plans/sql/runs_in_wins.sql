WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
names AS (
    SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name
    FROM player
)
SELECT player_name, avg(runs_scored) AS avg_runs_in_wins, count(*) AS innings_played
FROM (SELECT *, striker AS player_id FROM legal)
JOIN (SELECT match_id, player_id, player_team FROM player_match) USING (match_id, player_id)
JOIN (SELECT match_id, match_winner AS player_team FROM match_info)
    USING (match_id, player_team)
JOIN names USING (player_id)
GROUP BY ALL
