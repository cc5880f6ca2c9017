WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, bowled_at) - to_minutes(unnest([0, 15]))
                  AS window_start
    FROM ball_by_ball
    WHERE match_id IS NOT NULL AND bowled_at IS NOT NULL
)
SELECT match_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS deliveries,
       sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs,
       count(*) FILTER (bowler_wicket) AS wickets
FROM placed
GROUP BY ALL
