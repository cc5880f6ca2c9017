SELECT *, try(2025 - season_year) AS years_since_debut
FROM player_match
