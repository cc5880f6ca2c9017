WITH used AS (
    FROM ball_by_ball WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND striker IS NOT NULL
),
scores AS (
    SELECT striker, match_id, innings_no, coalesce(sum(runs_scored), 0)::BIGINT AS score
    FROM used
    GROUP BY ALL
),
careers AS (
    SELECT striker AS player_id,
           (SELECT min(player_name) FROM player WHERE player.player_id = scores.striker)
               AS player_name,
           count(*) AS innings, sum(score)::BIGINT AS runs, max(score) AS highest,
           count(*) FILTER (score BETWEEN 50 AND 99) AS fifties,
           count(*) FILTER (score >= 100) AS hundreds,
           (SELECT count(DISTINCT (used.match_id, used.innings_no))
            FROM used WHERE used.player_out = scores.striker) AS dismissals
    FROM scores
    GROUP BY striker
)
SELECT *, runs / nullif(dismissals, 0) AS average
FROM careers
