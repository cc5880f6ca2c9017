WITH fields AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM player_csv
    WHERE line_no > 1 AND trim(line) <> ''
)
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS player_id,
       f[2] AS player_name,
       f[4] AS batting_hand,
       f[5] AS bowling_skill
FROM fields
