WITH cells (table_name, column_name, cell) AS (
    SELECT 'ball_by_ball', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ball_by_ball) ON *)
    UNION ALL
    SELECT 'match_info', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM match_info) ON *)
    UNION ALL
    SELECT 'player', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM player) ON *)
    UNION ALL
    SELECT 'player_match', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM player_match) ON *)
    UNION ALL
    SELECT 'team', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM team) ON *)
),
sizes (table_name, row_count) AS (
    SELECT 'ball_by_ball', count(*) FROM ball_by_ball
    UNION ALL SELECT 'match_info', count(*) FROM match_info
    UNION ALL SELECT 'player', count(*) FROM player
    UNION ALL SELECT 'player_match', count(*) FROM player_match
    UNION ALL SELECT 'team', count(*) FROM team
),
counts AS (SELECT *, count(*) AS copies FROM cells GROUP BY ALL)
SELECT table_name, column_name, row_count,
       row_count - coalesce(sum(copies), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(sum(copies) FILTER (lower(trim(cell, ' ')) IN ('', 'null', 'n/a')), 0)::BIGINT
           AS placeholder_count,
       coalesce(max(copies), 0) AS top_count
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
