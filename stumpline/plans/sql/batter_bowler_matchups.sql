WITH matchups AS (
    SELECT striker, bowler, count(*) AS balls, count(DISTINCT match_id) AS matches,
           count(*) FILTER (runs_scored = 0) AS dots, count(*) FILTER (bowler_wicket) AS wickets,
           coalesce(sum(runs_scored), 0)::BIGINT AS runs
    FROM ball_by_ball
    WHERE wides = 0 AND noballs = 0 AND striker IS NOT NULL AND bowler IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * runs / balls AS strike_rate,
       100 * (sum(runs) OVER batter - runs) / nullif(sum(balls) OVER batter - balls, 0)
           AS other_strike_rate
FROM matchups
WINDOW batter AS (PARTITION BY striker)
