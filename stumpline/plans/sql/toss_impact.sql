SELECT match_id, toss_winner, toss_name, match_winner,
       if(toss_winner = match_winner, 'Won', 'Lost') AS match_outcome
FROM match_info
WHERE toss_name IS NOT NULL
