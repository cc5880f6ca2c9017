SELECT *, if(toss_winner = match_winner, 'Yes', 'No') AS toss_match_winner
FROM match_info
