WITH overs AS (
    SELECT match_id, innings_no, over_id, max(ball_id) - count(DISTINCT ball_id) AS holes
    FROM ball_by_ball
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id BETWEEN 1 AND 20
      AND ball_id >= 1
    GROUP BY ALL
)
SELECT match_id, innings_no, max(over_id) - count(*) AS missing_overs,
       sum(holes)::BIGINT AS missing_balls
FROM overs
GROUP BY ALL
HAVING missing_overs > 0 OR missing_balls > 0
