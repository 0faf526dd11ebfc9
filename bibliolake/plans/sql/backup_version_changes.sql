-- uses: both_loaded_rows
SELECT table_name, any_value(entity_id) AS entity_id, any_value(row_text) AS row_text,
    count(*) FILTER (version = 2) - count(*) FILTER (version = 1) AS n_added
FROM both_loaded_rows GROUP BY table_name, typed_cells HAVING n_added != 0
