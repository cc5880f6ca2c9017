SELECT match_id, innings_no, over_id, ball_id, runs_scored, extra_runs, bowler_wicket,
       coalesce(runs_scored::BIGINT + extra_runs > 6 OR bowler_wicket, false) AS high_impact
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
