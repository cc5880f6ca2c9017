SELECT team_batting, count(*) FILTER (runs_scored = 4) AS fours,
       count(*) FILTER (runs_scored = 6) AS sixes
FROM ball_by_ball
GROUP BY ALL
