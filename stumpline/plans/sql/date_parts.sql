SELECT *,
       year(match_date)::INT AS year, month(match_date)::INT AS month, day(match_date)::INT AS day
FROM match_info
