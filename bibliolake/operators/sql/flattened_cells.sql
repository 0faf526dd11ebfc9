-- Every cell of the flattened tables, with the text that it has once it is typed.
-- uses: flattened_rows, table_columns
SELECT * EXCLUDE (cells), cells[ordinal] AS cell, CASE kind
    WHEN 'i' THEN as_int(cell)::VARCHAR WHEN 'l' THEN as_bigint(cell)::VARCHAR
    WHEN 'f' THEN as_float(cell)::VARCHAR WHEN 'b' THEN as_boolean(cell)::VARCHAR
    WHEN 't' THEN as_timestamp(cell)::VARCHAR ELSE cell END AS typed
FROM flattened_rows JOIN table_columns USING (table_name)
