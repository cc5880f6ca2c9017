WITH scores AS (
    SELECT match_id, innings_no, striker, unnest([50, 100]) AS milestone, over_id, ball_id,
           (sum(coalesce(runs_scored, 0)) OVER batter)::BIGINT AS runs,
           count(*) FILTER (wides = 0) OVER batter AS balls
    FROM ball_by_ball
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL
      AND ball_id IS NOT NULL AND striker IS NOT NULL
    WINDOW batter AS (PARTITION BY match_id, innings_no, striker ORDER BY over_id, ball_id)
)
SELECT *
FROM scores
WHERE runs >= milestone
QUALIFY row_number() OVER (
    PARTITION BY match_id, innings_no, striker, milestone ORDER BY over_id, ball_id
) = 1
