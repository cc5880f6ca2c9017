WITH overs AS (
    SELECT match_id, innings_no, over_id,
           sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs,
           count(player_out) AS wickets, count(*) FILTER (wides = 0 AND noballs = 0) AS balls
    FROM ball_by_ball
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (balls), (sum(runs) OVER innings)::BIGINT AS score,
       (sum(wickets) OVER innings)::BIGINT AS wickets_down,
       6 * score / nullif(sum(balls) OVER innings, 0) AS run_rate
FROM overs
WINDOW innings AS (PARTITION BY match_id, innings_no ORDER BY over_id)
