SELECT outcome_type, count(*) AS matches FROM match_info GROUP BY ALL
