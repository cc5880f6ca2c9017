SELECT * REPLACE (
           lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
           coalesce(batting_hand, 'unknown') AS batting_hand,
           coalesce(bowling_skill, 'unknown') AS bowling_skill
       ),
       if(batting_hand LIKE '%left%', 'Left-Handed', 'Right-Handed') AS batting_style
FROM player
