WITH winners AS (
    SELECT *
    FROM ball_corrections
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL
      AND ball_id IS NOT NULL AND lower(change_type) IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY match_id, innings_no, over_id, ball_id
        ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
),
corrected AS (
    SELECT * FROM ball_by_ball ANTI JOIN winners USING (match_id, innings_no, over_id, ball_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE lower(change_type) = 'upsert'
),
accepted AS (
    SELECT *
    FROM corrected
    JOIN (SELECT match_id, max(season_year) AS season_year FROM match_info GROUP BY ALL)
        USING (match_id)
    WHERE innings_no IS NOT NULL AND ball_id IS NOT NULL AND over_id BETWEEN 1 AND 20
      AND runs_scored >= 0 AND extra_runs >= 0 AND wides >= 0 AND noballs >= 0
      AND striker IN (SELECT player_id FROM player) AND bowler IN (SELECT player_id FROM player)
    QUALIFY row_number() OVER (
        PARTITION BY match_id, innings_no, over_id, ball_id
        ORDER BY received_at DESC NULLS LAST, runs_scored DESC, wides DESC, noballs DESC,
                 striker DESC, bowler DESC, bowler_wicket DESC NULLS LAST
    ) = 1
),
roles AS (
    SELECT *, striker AS player_id, true AS bats FROM accepted
    UNION ALL
    SELECT *, bowler, false FROM accepted
)
SELECT season_year, player_id,
       count(DISTINCT match_id) AS matches,
       sum(if(bats, runs_scored, 0))::BIGINT AS runs,
       count(*) FILTER (bats AND wides = 0) AS balls_faced,
       count(*) FILTER (NOT bats AND wides = 0 AND noballs = 0) AS balls_bowled,
       sum(if(bats, 0, runs_scored::BIGINT + wides + noballs))::BIGINT AS runs_conceded,
       count(*) FILTER (NOT bats AND bowler_wicket) AS wickets
FROM roles
GROUP BY ALL
