WITH names (kind, spelling) AS (
    SELECT 'team', unnest([team1, team2, toss_winner, match_winner]) FROM match_info
    UNION ALL
    SELECT 'venue', venue_name FROM match_info
),
spellings AS (SELECT *, count(*) AS mentions FROM names WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT *, first(spelling) OVER alike AS usual_spelling
FROM spellings
WINDOW alike AS (
    PARTITION BY kind, translate(
        spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(9) || chr(160), 'abcdefghijklmnopqrstuvwxyz'
    )
    ORDER BY mentions DESC, spelling
)
QUALIFY spelling <> usual_spelling
