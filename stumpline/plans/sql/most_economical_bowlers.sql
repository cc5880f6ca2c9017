WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
names AS (
    SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name
    FROM player
),
economy AS (
    SELECT player_name, avg(runs_scored) AS avg_runs_per_ball,
           count(*) FILTER (bowler_wicket IS NOT NULL) AS total_wickets
    FROM (SELECT *, bowler AS player_id FROM legal WHERE over_id <= 6)
    JOIN (SELECT match_id, player_id FROM player_match) USING (match_id, player_id)
    JOIN names USING (player_id)
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY avg_runs_per_ball NULLS LAST, total_wickets DESC, player_name NULLS LAST
       )::INT AS position,
       *
FROM economy
QUALIFY position <= 10
