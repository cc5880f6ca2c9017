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
merged AS (
    SELECT *, false AS corrected
    FROM ball_by_ball ANTI JOIN winners USING (match_id, innings_no, over_id, ball_id)
    UNION ALL BY NAME
    SELECT *, true AS corrected FROM winners WHERE lower(change_type) = 'upsert'
)
SELECT match_id, innings_no, over_id, ball_id, striker, bowler, runs_scored, extra_runs, wides,
       noballs, out_type, lbw, bowler_wicket, corrected
FROM merged
