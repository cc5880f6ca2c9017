WITH lines AS (
    SELECT 'ball' AS kind, * FROM ball_csv
    UNION ALL SELECT 'match', * FROM match_csv
    UNION ALL SELECT 'appearance', * FROM player_match_csv
    UNION ALL SELECT 'player', * FROM player_csv
),
texts AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM lines
    WHERE line_no > 1 AND trim(line) <> ''
),
fields AS (
    SELECT *, list_transform(f, lambda x: try_cast(regexp_extract(x, '^[+-]?\d+$') AS BIGINT)) AS n
    FROM texts
),
balls (is_new, match_id, player_id, runs) AS (
    SELECT unnest([false, true]), match_id, striker, runs_scored
    FROM ball_by_ball WHERE wides = 0 AND noballs = 0
    UNION ALL
    SELECT true, n[1], n[7], try_cast(n[10] AS INT)
    FROM fields WHERE kind = 'ball' AND n[12] = 0 AND n[13] = 0
),
revised AS (
    SELECT n[2] AS match_id, try_cast(n[6] AS INT) AS season_year
    FROM fields WHERE kind = 'match' AND n[2] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY n[2] ORDER BY landed_at DESC, file_name DESC, line_no DESC
    ) = 1
),
matches (is_new, match_id, season_year) AS (
    SELECT false, match_id, season_year FROM match_info
    UNION ALL SELECT true, match_id, season_year FROM match_info ANTI JOIN revised USING (match_id)
    UNION ALL SELECT true, * FROM revised
),
appearances (is_new, match_id, player_id) AS (
    SELECT unnest([false, true]), match_id, player_id FROM player_match
    UNION ALL SELECT true, n[3], n[4] FROM fields WHERE kind = 'appearance'
),
names (is_new, player_id, name) AS (
    SELECT unnest([false, true]), player_id, player_name FROM player
    UNION ALL SELECT true, n[1], f[2] FROM fields WHERE kind = 'player'
)
SELECT lower(regexp_replace(name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
       season_year,
       (sum(runs) FILTER (NOT is_new))::BIGINT AS runs_before,
       (sum(runs) FILTER (is_new))::BIGINT AS runs_after,
       CASE WHEN bool_and(is_new) THEN 'added'
            WHEN NOT bool_or(is_new) THEN 'removed'
            WHEN runs_before IS NOT DISTINCT FROM runs_after THEN 'same'
            ELSE 'changed' END AS status
FROM balls
JOIN appearances USING (is_new, match_id, player_id)
JOIN names USING (is_new, player_id)
JOIN matches USING (is_new, match_id)
GROUP BY 1, 2
