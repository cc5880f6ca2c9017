WITH lines AS (
    SELECT 'match_csv' AS source, 17 AS width, * FROM match_csv
    UNION ALL
    SELECT 'player_match_csv', 22, * FROM player_match_csv
),
fields AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM lines
    WHERE line_no > 1 AND trim(line) <> ''
),
typed (source, position, column_name, kind) AS (
    VALUES ('match_csv', 1, 'match_sk', 'bigint'),
           ('match_csv', 2, 'match_id', 'bigint'),
           ('match_csv', 5, 'match_date', 'date'),
           ('match_csv', 6, 'season_year', 'int'),
           ('match_csv', 16, 'win_margin', 'int'),
           ('match_csv', 17, 'country_id', 'bigint'),
           ('player_match_csv', 1, 'player_match_sk', 'bigint'),
           ('player_match_csv', 2, 'playermatch_key', 'decimal'),
           ('player_match_csv', 3, 'match_id', 'bigint'),
           ('player_match_csv', 4, 'player_id', 'bigint'),
           ('player_match_csv', 6, 'dob', 'date'),
           ('player_match_csv', 13, 'season_year', 'int'),
           ('player_match_csv', 14, 'is_manofthematch', 'boolean'),
           ('player_match_csv', 15, 'age_as_on_match', 'int'),
           ('player_match_csv', 16, 'isplayers_team_won', 'boolean')
),
cells AS (SELECT *, f[position] AS cell FROM fields JOIN typed USING (source))
SELECT source, file_name, line_no, 'field_count' AS problem, line AS raw_text
FROM fields
WHERE len(f) <> width
UNION ALL
SELECT source, file_name, line_no, column_name, cell
FROM cells
WHERE cell IS NOT NULL AND NOT CASE kind
    WHEN 'int' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INT) IS NOT NULL
    WHEN 'bigint' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
    WHEN 'date'
        THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL
    WHEN 'boolean' THEN lower(cell) IN ('true', 'false')
    WHEN 'decimal' THEN try_cast(cell AS DECIMAL(10, 0)) IS NOT NULL
END
