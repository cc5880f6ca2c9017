SELECT *,
       CASE WHEN win_margin >= 100 THEN 'High' WHEN win_margin >= 50 THEN 'Medium' ELSE 'Low' END
           AS win_margin_category
FROM match_info
