SELECT *, if(batting_hand LIKE '%left%', 'Left-Handed', 'Right-Handed') AS batting_style
FROM player
