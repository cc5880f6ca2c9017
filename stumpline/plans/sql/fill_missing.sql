SELECT * REPLACE (
           coalesce(batting_hand, 'unknown') AS batting_hand,
           coalesce(bowling_skill, 'unknown') AS bowling_skill
       )
FROM player
