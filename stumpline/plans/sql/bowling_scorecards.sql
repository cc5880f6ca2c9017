WITH overs AS (
    SELECT match_id, innings_no, bowler AS player_id, over_id,
           count(*) FILTER (wides = 0 AND noballs = 0) AS bowled,
           sum(coalesce(runs_scored, 0)::BIGINT + coalesce(wides, 0) + coalesce(noballs, 0))
               AS cost,
           count(*) FILTER (bowler_wicket) AS taken
    FROM ball_by_ball
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND bowler IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, innings_no, player_id, sum(bowled)::BIGINT AS balls,
       count(over_id) FILTER (bowled >= 6 AND cost = 0) AS maidens,
       sum(cost)::BIGINT AS runs_conceded, sum(taken)::BIGINT AS wickets,
       6 * sum(cost) / nullif(sum(bowled), 0) AS economy
FROM overs
GROUP BY ALL
