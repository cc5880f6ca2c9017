WITH results AS (
    SELECT *
    FROM (SELECT DISTINCT match_id, team1, team2, match_winner FROM match_info)
    WHERE match_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY match_id) = 1 AND team1 <> team2
),
dates AS (SELECT match_id, max(match_date) AS match_date FROM match_info GROUP BY ALL)
SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, count(*) AS played,
       count(*) FILTER (match_winner = least(team1, team2)) AS a_wins,
       count(*) FILTER (match_winner = greatest(team1, team2)) AS b_wins,
       played - a_wins - b_wins AS undecided, max(match_date) AS last_met
FROM results JOIN dates USING (match_id)
GROUP BY team_a, team_b
