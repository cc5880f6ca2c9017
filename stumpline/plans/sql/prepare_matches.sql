SELECT *,
       year(match_date)::INT AS year, month(match_date)::INT AS month, day(match_date)::INT AS day,
       CASE WHEN win_margin >= 100 THEN 'High' WHEN win_margin >= 50 THEN 'Medium' ELSE 'Low' END
           AS win_margin_category,
       if(toss_winner = match_winner, 'Yes', 'No') AS toss_match_winner
FROM match_info
