WITH fields AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(replace(field, '"', ''), '')
           ) AS f
    FROM match_csv
    WHERE line_no > 1 AND trim(line) <> ''
),
landed AS (
    SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS match_sk,
           try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS match_id,
           f[3] AS team1,
           f[4] AS team2,
           try_cast(regexp_extract(f[5], '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
           try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS INT) AS season_year,
           f[7] AS venue_name,
           f[11] AS match_winner,
           try_cast(regexp_extract(f[16], '^[+-]?\d+$') AS INT) AS win_margin
    FROM fields
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY landed_at DESC, file_name DESC, line_no DESC
    ) = 1
),
listed AS (
    SELECT *
    FROM match_info
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY match_sk DESC, match_date DESC, season_year DESC, team1 DESC, team2 DESC,
                 venue_name DESC, match_winner DESC, win_margin DESC
    ) = 1
),
merged AS (
    SELECT *, if(match_id IN (SELECT match_id FROM listed), 'updated', 'inserted') AS status
    FROM landed
    UNION ALL BY NAME
    SELECT *, 'kept' AS status FROM listed ANTI JOIN landed USING (match_id)
)
SELECT match_id, match_sk, match_date, season_year, team1, team2, venue_name, match_winner,
       win_margin, status
FROM merged
WHERE match_id IS NOT NULL
