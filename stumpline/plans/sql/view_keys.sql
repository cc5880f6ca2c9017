SELECT 'ball_by_ball' AS view_name, 'match_id, innings_no, over_id, ball_id' AS key_columns,
       count(*) AS row_count,
       count(DISTINCT (match_id, innings_no, over_id, ball_id)) AS key_count
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0
UNION ALL
SELECT 'match', 'match_id', count(*), count(DISTINCT [match_id]) FROM match_info
UNION ALL
SELECT 'player', 'player_id', count(*), count(DISTINCT [player_id]) FROM player
UNION ALL
SELECT 'player_match', 'match_id, player_id', count(*), count(DISTINCT (match_id, player_id))
FROM player_match
UNION ALL
SELECT 'team', 'team_id', count(*), count(DISTINCT [team_id]) FROM team
