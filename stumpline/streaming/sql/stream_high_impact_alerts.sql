WITH alerts AS (
    SELECT DISTINCT match_id, innings_no, over_id, ball_id,
           CASE WHEN bowler_wicket THEN 'wicket'
                WHEN runs_scored::BIGINT + extra_runs > 6 THEN 'runs' END AS reason
    FROM ball_by_ball
    WHERE wides = 0 AND noballs = 0
),
venues AS (SELECT match_id, min(venue_name) AS venue_name FROM match_info GROUP BY ALL)
SELECT *
FROM (FROM alerts WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN venues USING (match_id)
