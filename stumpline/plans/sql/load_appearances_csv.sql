WITH fields AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM player_match_csv
    WHERE line_no > 1 AND trim(line) <> ''
)
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS player_match_sk,
       try_cast(f[2] AS DECIMAL(10, 0)) AS playermatch_key,
       try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS BIGINT) AS match_id,
       try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS BIGINT) AS player_id,
       f[5] AS player_name,
       try_cast(regexp_extract(f[6], '^\d{4}-\d\d-\d\d$') AS DATE) AS dob,
       f[7] AS batting_hand,
       f[8] AS bowling_skill,
       f[9] AS country_name,
       f[10] AS role_desc,
       f[11] AS player_team,
       f[12] AS opposit_team,
       try_cast(regexp_extract(f[13], '^[+-]?\d+$') AS INT) AS season_year,
       try_cast(regexp_extract(f[14], '(?i)^(true|false)$') AS BOOLEAN) AS is_manofthematch,
       try_cast(regexp_extract(f[15], '^[+-]?\d+$') AS INT) AS age_as_on_match,
       try_cast(regexp_extract(f[16], '(?i)^(true|false)$') AS BOOLEAN) AS isplayers_team_won,
       f[17] AS batting_status,
       f[18] AS bowling_status,
       f[19] AS player_captain,
       f[20] AS opposit_captain,
       f[21] AS player_keeper,
       f[22] AS opposit_keeper
FROM fields
