SELECT match_id, innings_no, over_id, ball_id, runs_scored, season_year, venue_name
FROM ball_by_ball JOIN match_info USING (match_id)
WHERE wides = 0 AND noballs = 0
