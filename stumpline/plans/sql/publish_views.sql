WITH views (view_name, table_name, added, row_count) AS (
    SELECT 'ball_by_ball', 'ball_by_ball', ['running_total_runs', 'high_impact'], count(*)
    FROM ball_by_ball WHERE wides = 0 AND noballs = 0
    UNION ALL
    SELECT 'match', 'match_info',
           ['year', 'month', 'day', 'win_margin_category', 'toss_match_winner'], count(*)
    FROM match_info
    UNION ALL
    SELECT 'player', 'player', ['batting_style'], count(*) FROM player
    UNION ALL
    SELECT 'player_match', 'player_match', ['veteran_status', 'years_since_debut'], count(*)
    FROM player_match
    UNION ALL
    SELECT 'team', 'team', [], count(*) FROM team
),
layouts AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS own
    FROM information_schema.columns
    GROUP BY ALL
)
SELECT view_name, generate_subscripts(own || added, 1)::INT AS position,
       unnest(own || added) AS column_name, row_count
FROM views JOIN layouts USING (table_name)
