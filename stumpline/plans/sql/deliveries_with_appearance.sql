WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
SELECT match_id, player_id, innings_no, over_id, ball_id, runs_scored, player_team, age_as_on_match
FROM (SELECT *, striker AS player_id FROM legal) JOIN player_match USING (match_id, player_id)
