WITH loads AS (
    SELECT match_id, runs_scored,
           unnest(CASE WHEN year(received_at) < 2022 THEN [1, 2, 3]
                       WHEN year(received_at) = 2022 THEN [2, 3]
                       ELSE [3] END) AS load_no
    FROM ball_by_ball
    WHERE wides = 0 AND noballs = 0
),
scores AS (
    SELECT load_no, match_id, venue_name, sum(runs_scored)::BIGINT AS score
    FROM loads JOIN match_info USING (match_id)
    GROUP BY ALL
)
SELECT load_no, venue_name, count(DISTINCT match_id) AS matches, avg(score) AS average_score,
       max(score) AS highest_score
FROM scores
GROUP BY ALL
