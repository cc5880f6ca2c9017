WITH layout AS (
    SELECT list(column_name ORDER BY ordinal_position) || ['running_total_runs', 'high_impact']
               AS names
    FROM information_schema.columns
    WHERE table_name = 'ball_by_ball'
)
SELECT generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name,
       (SELECT count(*) FROM ball_by_ball WHERE wides = 0 AND noballs = 0) AS row_count
FROM layout
