WITH lines AS (
    SELECT 'ball_csv' AS source, * FROM ball_csv
    UNION ALL SELECT 'match_csv', * FROM match_csv
    UNION ALL SELECT 'player_csv', * FROM player_csv
),
fields AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM lines
),
headers AS (
    SELECT source, generate_subscripts(f, 1)::INT AS position, lower(unnest(f)) AS column_name
    FROM (SELECT source, arg_min(f, file_name) AS f FROM fields WHERE line_no = 1 GROUP BY ALL)
),
cells AS (
    SELECT source, generate_subscripts(f, 1) AS position, unnest(f) AS cell
    FROM fields
    WHERE line_no > 1
),
types AS (
    SELECT source, position,
           CASE
               WHEN bool_and(is_whole AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
               WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
               WHEN bool_and(try_cast(cell AS DOUBLE) IS NOT NULL) THEN 'double'
               WHEN bool_and(cell LIKE '____-__-__' AND try_cast(cell AS DATE) IS NOT NULL)
                   THEN 'date'
               WHEN bool_and(cell LIKE '____-__-__%' AND try_cast(cell AS TIMESTAMP) IS NOT NULL)
                   THEN 'timestamp'
               WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
           END AS inferred_type
    FROM (SELECT *, regexp_full_match(cell, '[+-]?\d+') AS is_whole FROM cells)
    WHERE cell IS NOT NULL
    GROUP BY ALL
)
SELECT source, position, column_name, coalesce(inferred_type, 'string') AS inferred_type
FROM headers LEFT JOIN types USING (source, position)
