WITH fields AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM ball_csv
    WHERE line_no > 1 AND trim(line) <> ''
)
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS match_id,
       try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS INT) AS innings_no,
       try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS over_id,
       try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS INT) AS ball_id,
       try_cast(regexp_extract(f[7], '^[+-]?\d+$') AS BIGINT) AS striker,
       try_cast(regexp_extract(f[9], '^[+-]?\d+$') AS BIGINT) AS bowler,
       try_cast(regexp_extract(f[10], '^[+-]?\d+$') AS INT) AS runs_scored,
       try_cast(regexp_extract(f[11], '^[+-]?\d+$') AS INT) AS extra_runs,
       try_cast(regexp_extract(f[12], '^[+-]?\d+$') AS INT) AS wides,
       try_cast(regexp_extract(f[13], '^[+-]?\d+$') AS INT) AS noballs,
       f[14] AS out_type,
       CASE WHEN regexp_full_match(f[15], '(?i)[+-]?\d+|true|false')
            THEN regexp_full_match(f[15], '(?i)\+?0*1|true') END AS lbw,
       CASE WHEN regexp_full_match(f[16], '(?i)[+-]?\d+|true|false')
            THEN regexp_full_match(f[16], '(?i)\+?0*1|true') END AS bowler_wicket
FROM fields
