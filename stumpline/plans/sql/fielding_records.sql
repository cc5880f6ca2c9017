WITH seasons AS (SELECT match_id, max(season_year) AS season_year FROM match_info GROUP BY ALL)
SELECT season_year, fielder AS player_id,
       count(*) FILTER (kind IN ('caught', 'caught and bowled')) AS catches,
       count(*) FILTER (kind = 'stumped') AS stumpings,
       count(*) FILTER (kind = 'run out') AS run_outs
FROM (SELECT *, lower(trim(out_type, ' ')) AS kind FROM ball_by_ball) JOIN seasons USING (match_id)
WHERE season_year IS NOT NULL AND fielder IS NOT NULL
GROUP BY ALL
HAVING catches + stumpings + run_outs > 0
