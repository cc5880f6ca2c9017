WITH results AS (
    SELECT *
    FROM (SELECT DISTINCT match_id, team1, team2, match_winner, match_date FROM match_info)
    WHERE match_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY match_id) = 1 AND team1 <> team2
),
sides AS (
    SELECT *, team1 AS team, team2 AS opponent FROM results
    UNION ALL
    SELECT *, team2, team1 FROM results
),
games AS (
    SELECT team, match_date, match_winner IS NOT DISTINCT FROM team AS won,
           count(*) FILTER (NOT won) OVER (PARTITION BY team ORDER BY match_date, match_id)
               AS setbacks
    FROM sides
    WHERE match_date IS NOT NULL
),
streaks AS (
    SELECT team, setbacks, count(*) AS games, count(*) FILTER (won) AS wins,
           min(match_date) FILTER (won) AS first_win, max(match_date) FILTER (won) AS last_win
    FROM games
    GROUP BY ALL
)
SELECT team, sum(games)::BIGINT AS played, max(wins) AS longest_streak,
       first(first_win ORDER BY wins DESC, setbacks) AS streak_start,
       first(last_win ORDER BY wins DESC, setbacks) AS streak_end,
       last(wins ORDER BY setbacks) AS current_streak
FROM streaks
GROUP BY ALL
