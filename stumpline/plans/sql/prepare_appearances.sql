SELECT *, if(age_as_on_match >= 35, 'Veteran', 'Non-Veteran') AS veteran_status,
       try(2025 - season_year) AS years_since_debut
FROM player_match
