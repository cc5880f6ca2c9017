WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
SELECT (3 - grouping(season_year) - grouping(country_name) - grouping(venue_name))::INT AS level,
       season_year, country_name, venue_name, count(*) AS balls,
       count(DISTINCT match_id) AS matches, coalesce(sum(runs_scored), 0)::BIGINT AS runs,
       count(*) FILTER (runs_scored IN (4, 6)) AS boundaries,
       count(*) FILTER (bowler_wicket) AS wickets
FROM legal JOIN match_info USING (match_id)
GROUP BY ROLLUP (season_year, country_name, venue_name)
HAVING balls > 0
