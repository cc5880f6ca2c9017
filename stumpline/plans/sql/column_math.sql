SELECT match_id, innings_no, over_id, ball_id, runs_scored AS a, extra_runs AS b,
       a::BIGINT + b AS total,
       a::BIGINT - b AS difference,
       a::BIGINT * b AS product,
       a::BIGINT // nullif(b, 0) AS quotient,
       a::BIGINT % nullif(b, 0) AS remainder,
       CASE WHEN a >= 0 THEN sqrt(a) END AS square_root,
       pow(a, 2) AS square
FROM ball_by_ball
