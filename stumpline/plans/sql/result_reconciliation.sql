WITH innings AS (
    SELECT match_id, innings_no, count(player_out) AS wickets,
           sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))::BIGINT AS total
    FROM ball_by_ball
    GROUP BY ALL
)
SELECT DISTINCT match_id, win_type, win_margin, setting.total AS first_total,
       chasing.total AS second_total,
       CASE WHEN first_total IS NULL OR second_total IS NULL THEN NULL
            WHEN win_type = 'runs' THEN first_total - second_total
            ELSE 10 - chasing.wickets END AS computed_margin,
       CASE WHEN win_margin = computed_margin THEN 'agrees'
            WHEN win_margin <> computed_margin THEN 'differs'
            ELSE 'unchecked' END AS status
FROM match_info
LEFT JOIN (FROM innings WHERE innings_no = 1) AS setting USING (match_id)
LEFT JOIN (FROM innings WHERE innings_no = 2) AS chasing USING (match_id)
WHERE match_id IS NOT NULL AND win_type IN ('runs', 'wickets')
