SELECT bowler, avg(runs_scored) AS avg_runs
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0 AND bowler IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 120
