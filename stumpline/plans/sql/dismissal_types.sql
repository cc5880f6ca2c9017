SELECT out_type, count(*) AS frequency
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0 AND out_type IS NOT NULL
GROUP BY ALL
