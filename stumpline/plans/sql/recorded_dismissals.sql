SELECT match_id, innings_no, over_id, ball_id, out_type, player_out, bowler, fielder
FROM ball_by_ball
WHERE out_type IS NOT NULL
