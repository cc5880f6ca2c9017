WITH positions AS (
    SELECT match_id, innings_no, over_id, ball_id, count(player_out) > 0 AS is_fall
    FROM ball_by_ball
    WHERE over_id IS NOT NULL AND ball_id IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (is_fall) OVER (
                  PARTITION BY match_id, innings_no ORDER BY over_id, ball_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              )::INT AS wicket_no
    FROM positions
)
SELECT match_id, innings_no, wicket_no,
       least(min(striker), min(non_striker)) AS batter_a,
       greatest(max(striker), max(non_striker)) AS batter_b,
       sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs,
       count(*) FILTER (wides = 0 AND noballs = 0) AS balls, NOT bool_or(is_fall) AS unbroken
FROM ball_by_ball JOIN numbered USING (match_id, innings_no, over_id, ball_id)
GROUP BY ALL
