SELECT over_id, avg(runs_scored) AS avg_runs, count(runs_scored) AS scored_balls, count(*) AS balls
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
GROUP BY ALL
