SELECT team1, count(*) AS matches_played, count(*) FILTER (match_winner = team1) AS wins_after_toss
FROM match_info
WHERE toss_winner = team1
GROUP BY ALL
