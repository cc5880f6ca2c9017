WITH children (link, parent, key) AS (
    SELECT 'delivery_match', 'match', match_id::VARCHAR FROM ball_by_ball
    UNION ALL
    SELECT 'striker_appearance', 'appearance', match_id || '/' || striker FROM ball_by_ball
    UNION ALL
    SELECT 'bowler_appearance', 'appearance', match_id || '/' || bowler FROM ball_by_ball
    UNION ALL
    SELECT 'appearance_player', 'player', player_id::VARCHAR FROM player_match
    UNION ALL
    SELECT 'appearance_match', 'match', match_id::VARCHAR FROM player_match
    UNION ALL
    SELECT 'match_team', 'team', team1 FROM match_info
),
parents (parent, key, copies) AS (
    SELECT 'match', match_id::VARCHAR, count(*) FROM match_info GROUP BY ALL
    UNION ALL
    SELECT 'appearance', match_id || '/' || player_id, count(*) FROM player_match GROUP BY ALL
    UNION ALL
    SELECT 'player', player_id::VARCHAR, count(*) FROM player GROUP BY ALL
    UNION ALL
    SELECT 'team', team_name, count(*) FROM team GROUP BY ALL
),
links AS (
    SELECT unnest(['delivery_match', 'striker_appearance', 'bowler_appearance',
                   'appearance_player', 'appearance_match', 'match_team']) AS link
)
SELECT link,
       count(parent) AS child_rows,
       count(parent) FILTER (key IS NULL) AS null_key_rows,
       count(key) FILTER (copies IS NULL) AS unmatched_rows,
       count(*) FILTER (copies > 1) AS repeated_rows,
       coalesce(sum(copies), 0)::BIGINT AS joined_rows
FROM links LEFT JOIN children USING (link) LEFT JOIN parents USING (parent, key)
GROUP BY ALL
