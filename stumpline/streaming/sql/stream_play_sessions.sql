WITH gaps AS (
    SELECT *, bowled_at > lag(bowled_at) OVER (PARTITION BY match_id ORDER BY bowled_at)
                          + INTERVAL 10 MINUTE AS resumes
    FROM ball_by_ball
    WHERE match_id IS NOT NULL AND bowled_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY match_id ORDER BY bowled_at) AS breaks
    FROM gaps
)
SELECT match_id, min(bowled_at) AS first_ball_at, max(bowled_at) AS last_ball_at,
       count(*) AS deliveries,
       sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs
FROM numbered
GROUP BY match_id, breaks
