WITH seasons AS (SELECT match_id, max(season_year) AS season_year FROM match_info GROUP BY ALL),
credits (match_id, board, player_id, amount) AS (
    SELECT match_id, 'runs', striker, runs_scored FROM ball_by_ball
    UNION ALL
    SELECT match_id, 'wickets', bowler, 1 FROM ball_by_ball WHERE bowler_wicket
    UNION ALL
    SELECT match_id, 'catches', fielder, 1 FROM ball_by_ball
    WHERE lower(trim(out_type, ' ')) IN ('caught', 'caught and bowled')
),
totals AS (
    SELECT season_year, board, player_id, coalesce(sum(amount), 0)::BIGINT AS total
    FROM credits JOIN seasons USING (match_id)
    WHERE season_year IS NOT NULL AND player_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season_year, board ORDER BY total DESC)::INT AS place
FROM totals
QUALIFY total > 0 AND place <= 10
