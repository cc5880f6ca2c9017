SELECT toss_winner, if(toss_winner = match_winner, 'Won', 'Lost') AS match_outcome,
       count(*) AS matches
FROM match_info
WHERE toss_name IS NOT NULL AND toss_winner IS NOT NULL
GROUP BY ALL
