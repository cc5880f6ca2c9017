WITH figures AS (
    SELECT CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id <= 15 THEN 'middle'
                WHEN over_id > 15 THEN 'death' END AS phase,
           bowler AS player_id, count(*) FILTER (wides = 0 AND noballs = 0) AS balls,
           sum(coalesce(runs_scored, 0)::BIGINT + coalesce(wides, 0) + coalesce(noballs, 0))::BIGINT
               AS runs_conceded,
           count(*) FILTER (bowler_wicket) AS wickets
    FROM ball_by_ball
    WHERE innings_no IN (1, 2) AND bowler IS NOT NULL AND over_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, 6 * runs_conceded / balls AS economy,
       rank() OVER (PARTITION BY phase ORDER BY economy)::INT AS economy_rank
FROM figures
WHERE balls >= 30
