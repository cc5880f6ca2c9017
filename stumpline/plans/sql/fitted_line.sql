WITH points AS (
    SELECT match_id, innings_no, (sum(runs_scored) FILTER (over_id <= 6))::BIGINT AS x,
           sum(runs_scored)::BIGINT AS y
    FROM ball_by_ball
    WHERE wides = 0 AND noballs = 0 AND match_id IS NOT NULL AND innings_no IS NOT NULL
    GROUP BY ALL
),
line AS (
    SELECT count(*) AS points,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL
),
fits AS (
    SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * x AS fitted FROM points
)
SELECT *,
       y - fitted AS residual,
       (
           SELECT 'y = ' || rtrim(rtrim(intercept::DECIMAL(38, 2)::VARCHAR, '0'), '.')
               || ' + ' || rtrim(rtrim(slope::DECIMAL(38, 2)::VARCHAR, '0'), '.') || ' x'
           FROM line
       ) AS equation
FROM fits
