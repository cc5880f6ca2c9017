WITH checked AS (
    SELECT *,
           CASE
               WHEN match_id IS NULL OR innings_no IS NULL OR over_id IS NULL OR ball_id IS NULL
                   THEN 'missing_key'
               WHEN (over_id BETWEEN 1 AND 20 AND runs_scored >= 0 AND extra_runs >= 0
                     AND wides >= 0 AND noballs >= 0) IS NOT TRUE
                   THEN 'bad_value'
               WHEN (match_id IN (SELECT match_id FROM match_info)) IS NOT TRUE
                   THEN 'unknown_match'
               WHEN (striker IN (SELECT player_id FROM player)
                     AND bowler IN (SELECT player_id FROM player)) IS NOT TRUE
                   THEN 'unknown_player'
           END AS fault
    FROM ball_by_ball
)
SELECT match_id, innings_no, over_id, ball_id, received_at,
       coalesce(fault, if(row_number() OVER arrivals = 1, 'accepted', 'superseded')) AS status
FROM checked
WINDOW arrivals AS (
    PARTITION BY match_id, innings_no, over_id, ball_id, fault ORDER BY received_at DESC NULLS LAST
)
