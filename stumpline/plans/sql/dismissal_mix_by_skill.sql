WITH taken AS (
    SELECT coalesce((SELECT min(bowling_skill) FROM player WHERE player_id = bowler), 'unknown')
               AS bowling_skill,
           lower(trim(out_type, ' ')) AS kind
    FROM ball_by_ball
    WHERE bowler_wicket
)
SELECT bowling_skill, count(*) AS wickets,
       count(*) FILTER (kind = 'caught') AS caught, count(*) FILTER (kind = 'bowled') AS bowled,
       count(*) FILTER (kind = 'lbw') AS lbw, count(*) FILTER (kind = 'stumped') AS stumped,
       wickets - caught - bowled - lbw - stumped AS other
FROM taken
GROUP BY bowling_skill
