-- Every field of the routed CSV records, and what is wrong with it or with its record.
-- uses: csv_files, table_columns
WITH split_records AS (
    SELECT file_name, record_no, table_name, list_transform(
        regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^,"]*),', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS cells,
        len(cells) = n_fields AND len(split(csv_text, '"')) % 2 = 1 AS is_whole
    FROM csv_records JOIN csv_files USING (file_name) WHERE record_no > header_no
)
SELECT * EXCLUDE (cells), cells[ordinal] AS cell, CASE
    WHEN NOT is_whole THEN 'shape'
    WHEN cell IS NULL THEN if(is_required, 'missing', NULL)
    WHEN CASE kind WHEN 'i' THEN as_int(cell) IS NULL WHEN 'l' THEN as_bigint(cell) IS NULL
                   WHEN 'f' THEN as_float(cell) IS NULL WHEN 'b' THEN as_boolean(cell) IS NULL
                   WHEN 't' THEN as_timestamp(cell) IS NULL WHEN 'j' THEN NOT json_valid(cell) END
    THEN 'bad_value' END AS problem
FROM split_records JOIN table_columns USING (table_name)
