WITH timed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(bowled_at)) / 3.6e9 AS hours
    FROM ball_by_ball
    WHERE bowled_at IS NOT NULL
)
SELECT date_trunc('month', bowled_at)::DATE AS month,
       count(*) FILTER (hours BETWEEN 0 AND 1) AS within_hour,
       count(*) FILTER (hours > 1 AND hours <= 24) AS within_day,
       count(*) FILTER (hours > 24) AS later,
       count(*) FILTER (coalesce(hours, -1) < 0) AS untimed,
       max(received_at) AS last_received_at
FROM timed
GROUP BY ALL
