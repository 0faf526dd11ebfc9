-- uses: table_columns, loaded_cells
SELECT table_name, t.column_name, ordinal,
       CASE t.kind WHEN 'i' THEN 'int' WHEN 'l' THEN 'bigint' WHEN 'f' THEN 'float'
            WHEN 'b' THEN 'boolean' WHEN 't' THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       t.is_required, count(cell) AS n_values, count(record_no) - count(cell) AS n_nulls
FROM table_columns t LEFT JOIN loaded_cells USING (table_name, ordinal) GROUP BY ALL
