WITH cards AS (
    SELECT match_id, innings_no, striker AS player_id,
           coalesce(sum(runs_scored), 0)::BIGINT AS runs, count(*) FILTER (wides = 0) AS balls,
           count(*) FILTER (runs_scored = 4) AS fours, count(*) FILTER (runs_scored = 6) AS sixes
    FROM ball_by_ball
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND striker IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * runs / nullif(balls, 0) AS strike_rate,
       EXISTS (
           FROM ball_by_ball AS ball
           WHERE ball.match_id = cards.match_id AND ball.innings_no = cards.innings_no
             AND ball.player_out = cards.player_id
       ) AS dismissed
FROM cards
