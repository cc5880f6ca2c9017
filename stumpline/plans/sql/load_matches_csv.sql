WITH fields AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM match_csv
    WHERE line_no > 1 AND trim(line) <> ''
)
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS match_sk,
       try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS match_id,
       f[3] AS team1,
       f[4] AS team2,
       try_cast(regexp_extract(f[5], '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
       try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS INT) AS season_year,
       f[7] AS venue_name,
       f[8] AS city_name,
       f[9] AS country_name,
       f[10] AS toss_winner,
       f[11] AS match_winner,
       f[12] AS toss_name,
       f[13] AS win_type,
       f[14] AS outcome_type,
       f[15] AS manofmach,
       try_cast(regexp_extract(f[16], '^[+-]?\d+$') AS INT) AS win_margin,
       try_cast(regexp_extract(f[17], '^[+-]?\d+$') AS BIGINT) AS country_id
FROM fields
