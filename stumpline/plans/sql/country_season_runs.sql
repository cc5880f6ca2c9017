SELECT country_name, season_year, sum(runs_scored)::BIGINT AS runs
FROM ball_by_ball JOIN match_info USING (match_id)
WHERE wides = 0 AND noballs = 0
GROUP BY ALL
