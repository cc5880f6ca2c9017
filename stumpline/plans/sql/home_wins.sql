SELECT match_id, team1, team2, venue_name, win_type, win_margin
FROM match_info
WHERE match_winner = team1
