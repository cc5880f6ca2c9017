SELECT match_id, innings_no, over_id, ball_id, coalesce(runs_scored, 0)::BIGINT AS bat_runs,
       bat_runs + coalesce(extra_runs, 0) AS team_runs,
       bat_runs + coalesce(wides, 0) + coalesce(noballs, 0) AS conceded_runs
FROM ball_by_ball
