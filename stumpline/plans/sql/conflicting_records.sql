WITH matches AS (
    SELECT match_id::VARCHAR AS record_key, [COLUMNS(* EXCLUDE (match_sk))::VARCHAR] AS '\0'
    FROM match_info
),
players AS (SELECT player_id::VARCHAR AS record_key, [COLUMNS(*)::VARCHAR] AS '\0' FROM player),
appearances AS (
    SELECT match_id || '/' || player_id AS record_key,
           [COLUMNS(* EXCLUDE (player_match_sk))::VARCHAR] AS '\0'
    FROM player_match
),
teams AS (SELECT team_id::VARCHAR AS record_key, [COLUMNS(*)::VARCHAR] AS '\0' FROM team),
-- Each cell is wrapped in a list above, because UNPIVOT would drop a bare null.
cells (table_name, record_key, column_name, cell) AS (
    SELECT 'match_info', * FROM (UNPIVOT matches ON COLUMNS(* EXCLUDE (record_key)))
    UNION ALL
    SELECT 'player', * FROM (UNPIVOT players ON COLUMNS(* EXCLUDE (record_key)))
    UNION ALL
    SELECT 'player_match', * FROM (UNPIVOT appearances ON COLUMNS(* EXCLUDE (record_key)))
    UNION ALL
    SELECT 'team', * FROM (UNPIVOT teams ON COLUMNS(* EXCLUDE (record_key)))
)
SELECT table_name, record_key, column_name, count(*) AS row_count
FROM cells
WHERE record_key IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT cell) > 1
