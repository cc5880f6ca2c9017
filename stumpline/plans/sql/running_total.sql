SELECT match_id, innings_no, over_id, ball_id, runs_scored,
       sum(runs_scored) OVER (
           PARTITION BY match_id, innings_no ORDER BY over_id NULLS FIRST
       )::BIGINT AS running_total_runs
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
