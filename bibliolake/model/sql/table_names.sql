-- The 31 tables, with their entity and their number of columns and of CSV fields.
-- uses: table_columns
SELECT table_name, split_part(table_name, '_', 1) AS entity, count(*)::INTEGER AS n_columns,
       count(*) FILTER (is_in_csv) AS n_fields
FROM table_columns GROUP BY ALL
