WITH legal AS (SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0),
names AS (
    SELECT player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name
    FROM player
),
holders AS (
    SELECT player_name, player_id, coalesce(sum(runs_scored), 0)::BIGINT AS runs
    FROM (SELECT DISTINCT * FROM names) LEFT JOIN legal ON striker = player_id
    WHERE player_name IS NOT NULL AND player_id IS NOT NULL
    GROUP BY ALL
)
SELECT player_name, player_id, count(*) OVER same_name AS players, runs,
       (sum(runs) OVER same_name)::BIGINT AS name_runs
FROM holders
WINDOW same_name AS (PARTITION BY player_name)
QUALIFY players > 1
