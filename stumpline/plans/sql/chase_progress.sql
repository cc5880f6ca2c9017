WITH scored AS (
    SELECT *, coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0) AS runs FROM ball_by_ball
),
targets AS (
    SELECT match_id, 1 + sum(runs)::BIGINT AS target FROM scored WHERE innings_no = 1 GROUP BY ALL
)
SELECT DISTINCT match_id, over_id, ball_id, target,
       target - (sum(runs) OVER chase)::BIGINT AS runs_needed,
       120 - count(*) FILTER (wides = 0 AND noballs = 0) OVER chase AS balls_left,
       count(player_out) OVER chase AS wickets_down,
       CASE WHEN runs_needed > 0 AND balls_left > 0 THEN 6 * runs_needed / balls_left END
           AS required_rate
FROM scored JOIN targets USING (match_id)
WHERE innings_no = 2 AND over_id IS NOT NULL AND ball_id IS NOT NULL
WINDOW chase AS (PARTITION BY match_id ORDER BY over_id, ball_id)
