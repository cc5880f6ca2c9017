WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
scores AS (
    SELECT match_id, venue_name, sum(runs_scored)::BIGINT AS score
    FROM legal JOIN match_info USING (match_id)
    GROUP BY ALL
)
SELECT venue_name, avg(score) AS average_score, max(score) AS highest_score
FROM scores
GROUP BY ALL
