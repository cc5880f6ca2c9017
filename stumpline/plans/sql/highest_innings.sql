WITH innings AS (
    SELECT match_id, innings_no, sum(runs_scored)::BIGINT AS total_runs,
           sum(runs_scored) / count(runs_scored) AS average_runs
    FROM ball_by_ball
    WHERE wides = 0 AND noballs = 0 AND match_id IS NOT NULL AND innings_no IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY total_runs DESC NULLS LAST, match_id NULLS LAST, innings_no NULLS LAST
       )::INT AS position,
       *
FROM innings
QUALIFY position <= 20
