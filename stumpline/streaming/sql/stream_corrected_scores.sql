WITH winners AS (
    SELECT *
    FROM ball_corrections
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL
      AND ball_id IS NOT NULL AND lower(change_type) IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY match_id, innings_no, over_id, ball_id
        ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
),
versions AS (
    SELECT *, 'before' AS version FROM ball_by_ball
    UNION ALL BY NAME
    SELECT *, 'after' AS version
    FROM ball_by_ball ANTI JOIN winners USING (match_id, innings_no, over_id, ball_id)
    UNION ALL BY NAME
    SELECT *, 'after' AS version FROM winners WHERE lower(change_type) = 'upsert'
)
SELECT match_id, innings_no, positions,
       coalesce(sum(runs_scored) FILTER (version = 'before'), 0)::BIGINT AS runs_before,
       coalesce(sum(runs_scored) FILTER (version = 'after'), 0)::BIGINT AS runs_after
FROM (SELECT match_id, innings_no, count(*) AS positions FROM winners GROUP BY ALL)
LEFT JOIN (FROM versions WHERE wides = 0 AND noballs = 0) USING (match_id, innings_no)
GROUP BY ALL
