SELECT season_year, match_id, match_winner, win_type, win_margin
FROM match_info
ORDER BY season_year NULLS FIRST, win_margin DESC NULLS LAST
