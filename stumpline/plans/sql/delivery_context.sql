WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
names AS (
    SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name
    FROM player
),
involvements AS (
    SELECT *, 'striker' AS role, striker AS player_id FROM legal
    UNION ALL
    SELECT *, 'bowler', bowler FROM legal
)
SELECT match_id, innings_no, over_id, ball_id, role, player_id, names.player_name, player_team,
       if(age_as_on_match >= 35, 'Veteran', 'Non-Veteran') AS veteran_status,
       match_info.season_year, venue_name, runs_scored
FROM involvements
JOIN player_match USING (match_id, player_id)
JOIN names USING (player_id)
JOIN match_info USING (match_id)
