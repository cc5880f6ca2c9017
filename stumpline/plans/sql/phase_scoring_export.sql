SELECT CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id <= 15 THEN 'middle'
            WHEN over_id > 15 THEN 'death' END AS phase,
       sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs,
       count(*) FILTER (wides = 0 AND noballs = 0) AS balls, count(player_out) AS wickets
FROM ball_by_ball
GROUP BY ALL
