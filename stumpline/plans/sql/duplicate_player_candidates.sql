WITH cleaned AS (
    SELECT player_id, dob,
           trim(lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g'))) AS name
    FROM player
)
SELECT a.player_id AS player_a, b.player_id AS player_b,
       min(levenshtein(a.name, b.name))::INT AS edits
FROM cleaned AS a JOIN cleaned AS b ON a.dob = b.dob AND a.player_id < b.player_id
WHERE a.name <> '' AND b.name <> ''
GROUP BY ALL
HAVING edits <= 2
