WITH tosses AS (
    SELECT DISTINCT match_id, venue_name, lower(trim(toss_name, ' ')) AS decision, toss_winner,
           match_winner
    FROM match_info
),
venues AS (
    SELECT venue_name, decision, count(*) AS n,
           count(*) FILTER (toss_winner = match_winner) AS wins, wins / n AS p, 1.96::DOUBLE AS z,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread
    FROM tosses
    WHERE COLUMNS(*) IS NOT NULL AND decision IN ('bat', 'field')
    GROUP BY venue_name, decision
)
SELECT venue_name, decision, n AS matches, wins, p AS win_rate,
       if(wins = 0, 0, (p + z * z / (2 * n) - spread) / (1 + z * z / n)) AS rate_low,
       (p + z * z / (2 * n) + spread) / (1 + z * z / n) AS rate_high,
       sum(wins) OVER (PARTITION BY decision) / sum(n) OVER (PARTITION BY decision) AS overall_rate
FROM venues
