WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(match_date)), max(match_date),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM match_info
),
months AS (
    SELECT year(first_day)::INT AS year, month(first_day)::INT AS month,
           count(match_date) AS matches, count(*) FILTER (win_margin >= 100) AS high_margin,
           count(*) FILTER (win_margin BETWEEN 50 AND 99) AS medium_margin,
           matches - high_margin - medium_margin AS low_margin,
           count(*) FILTER (toss_winner = match_winner) AS toss_wins
    FROM calendar LEFT JOIN match_info ON date_trunc('month', match_date) = first_day
    GROUP BY first_day
)
SELECT *,
       sum(toss_wins) OVER past_year / nullif(sum(matches) OVER past_year, 0) AS toss_win_rate_12m
FROM months
WINDOW past_year AS (ORDER BY year, month ROWS 11 PRECEDING)
