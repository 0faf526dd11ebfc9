-- uses: table_names, flattened_cells
WITH units AS (
    SELECT table_name, if(table_name LIKE 'works%', file_path, '') AS unit,
           count(*) FILTER (ordinal = 1) AS n_rows,
           bool_or(typed IS NULL AND (is_required OR cell IS NOT NULL)) AS is_bad
    FROM flattened_cells GROUP BY ALL
)
SELECT table_name, coalesce(sum(n_rows), 0)::BIGINT AS n_flattened,
       coalesce(sum(n_rows) FILTER (NOT is_bad), 0)::BIGINT AS n_loaded,
       count(*) FILTER (is_bad) AS n_units_rejected,
       coalesce(sum(n_rows) FILTER (is_bad), 0)::BIGINT AS n_rejected
FROM table_names LEFT JOIN units USING (table_name) GROUP BY ALL
