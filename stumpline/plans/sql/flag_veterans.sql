SELECT *, if(age_as_on_match >= 35, 'Veteran', 'Non-Veteran') AS veteran_status
FROM player_match
