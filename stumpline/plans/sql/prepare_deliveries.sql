SELECT *,
       sum(runs_scored) OVER (
           PARTITION BY match_id, innings_no ORDER BY over_id NULLS FIRST
       )::BIGINT AS running_total_runs,
       coalesce(runs_scored::BIGINT + extra_runs > 6 OR bowler_wicket, false) AS high_impact
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
