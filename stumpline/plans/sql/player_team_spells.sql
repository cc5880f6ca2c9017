WITH dates AS (SELECT match_id, max(match_date) AS match_date FROM match_info GROUP BY ALL),
listed AS (
    SELECT DISTINCT player_id, match_id, player_team, match_date
    FROM player_match JOIN dates USING (match_id)
    WHERE player_id IS NOT NULL AND player_team IS NOT NULL AND match_date IS NOT NULL
),
moves AS (
    SELECT *, row_number() OVER career AS step,
           player_team IS DISTINCT FROM lag(player_team) OVER career AS has_moved
    FROM listed
    WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id, player_team)
),
numbered AS (
    SELECT *, count_if(has_moved) OVER (PARTITION BY player_id ORDER BY step)::INT AS spell_no,
           count_if(has_moved) OVER (PARTITION BY player_id) AS spells
    FROM moves
)
SELECT player_id, spell_no, player_team, min(match_date) AS first_date,
       max(match_date) AS last_date, count(*) AS appearances, spell_no = spells AS is_current
FROM numbered
GROUP BY ALL
