SELECT match_id, innings_no, sum(runs_scored)::BIGINT AS total_runs,
       sum(runs_scored) / count(runs_scored) AS average_runs
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
GROUP BY ALL
