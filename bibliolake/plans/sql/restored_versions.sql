-- The totals of both backed-up states. How many rows the second one stores is not fixed.
-- uses: both_loaded_rows, table_names
SELECT version, table_name, count(row_text) AS n_rows, coalesce(sum(n_nulls), 0)::BIGINT AS n_nulls,
    coalesce(sum(text_chars), 0)::BIGINT AS text_chars,
    version = 1 OR table_name IN (
        SELECT table_name FROM both_loaded_rows GROUP BY table_name, typed_cells
        HAVING count(*) FILTER (version = 1) != count(*) FILTER (version = 2)) AS is_changed
FROM (SELECT table_name, unnest([1, 2]) AS version FROM table_names)
LEFT JOIN both_loaded_rows USING (version, table_name) GROUP BY version, table_name
