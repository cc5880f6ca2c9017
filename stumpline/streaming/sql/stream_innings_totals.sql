SELECT match_id, innings_no, count(*) AS balls, sum(runs_scored)::BIGINT AS total_runs,
       avg(runs_scored) AS average_runs, max(over_id) AS last_over
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
GROUP BY ALL
