-- uses: table_names, flattened_cells
SELECT table_name, count(*) FILTER (ordinal = 1) AS n_rows,
       count(DISTINCT cell) FILTER (ordinal = 1) AS n_parents,
       count(ordinal) - count(cell) AS n_empty,
       coalesce(sum(length(cell)) FILTER (kind = ''), 0)::BIGINT AS text_chars
FROM table_names LEFT JOIN flattened_cells USING (table_name) WHERE entity != 'works' GROUP BY ALL
