WITH dates AS (SELECT match_id, max(match_date) AS match_date FROM match_info GROUP BY ALL),
scores AS (
    SELECT striker AS player_id, match_id, match_date, coalesce(sum(runs_scored), 0)::BIGINT AS runs
    FROM ball_by_ball JOIN dates USING (match_id)
    WHERE striker IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
SELECT player_id, match_id, match_date, (row_number() OVER career)::INT AS match_no, runs,
       (sum(runs) OVER career)::BIGINT AS career_runs,
       avg(runs) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form,
       (match_date - lag(match_date) OVER career)::INT AS days_since_last
FROM scores
WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id)
