WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
seasons AS (SELECT match_id, max(season_year) AS season_year FROM match_info GROUP BY ALL)
SELECT season_year, count(*) AS deliveries, count(DISTINCT match_id) AS matches,
       coalesce(sum(runs_scored), 0)::BIGINT AS total_runs,
       count(*) FILTER (runs_scored::BIGINT + extra_runs > 6 OR bowler_wicket) AS high_impact_balls
FROM legal LEFT JOIN seasons USING (match_id)
GROUP BY ALL
