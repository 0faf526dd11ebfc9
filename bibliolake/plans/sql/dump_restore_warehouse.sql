-- uses: table_names, loaded_cells
SELECT table_name, n_columns, count(*) FILTER (ordinal = 1) AS n_rows,
       count(ordinal) - count(cell) AS n_nulls,
       coalesce(sum(length(cell)) FILTER (kind = ''), 0)::BIGINT AS text_chars
FROM table_names LEFT JOIN loaded_cells USING (table_name) GROUP BY ALL
