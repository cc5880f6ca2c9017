WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0)
SELECT season_year, if(age_as_on_match >= 35, 'Veteran', 'Non-Veteran') AS veteran_status,
       if(player.batting_hand LIKE '%left%', 'Left-Handed', 'Right-Handed') AS batting_style,
       count(DISTINCT striker) AS players, count(*) AS balls, avg(runs_scored) AS avg_runs,
       count(*) FILTER (runs_scored::BIGINT + extra_runs > 6 OR bowler_wicket) AS high_impact_balls
FROM (SELECT *, striker AS player_id FROM legal)
JOIN player_match USING (match_id, player_id)
JOIN player USING (player_id)
GROUP BY ALL
