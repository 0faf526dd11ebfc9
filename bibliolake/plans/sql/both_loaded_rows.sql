-- The rows that load from the first export and from the migrated one, as lists of typed cells that
-- compare as their values do, with each cell as a comparison shows it.
-- uses: table_columns
WITH records AS (
    SELECT *, regexp_replace(replace(file_name, '.csv.gz', ''), '_\d*$', '') AS table_name,
        list_transform(regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^,"]*),', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM (SELECT 1 AS version, * FROM csv_records UNION ALL BY NAME
          SELECT 2 AS version, * FROM migrated_records)
    WHERE file_name LIKE '%.gz' QUALIFY record_no > min(record_no) OVER (PARTITION BY version, file_name)
), cells AS (
    SELECT *, fields[ordinal] AS cell, {
        'whole': CASE kind WHEN 'i' THEN as_int(cell) WHEN 'l' THEN as_bigint(cell)
            WHEN 'b' THEN as_boolean(cell)::INTEGER WHEN 't' THEN epoch_us(as_timestamp(cell)) END,
        'part': CASE kind WHEN 'f' THEN as_float(cell)::DOUBLE + 0 END,
        'text': CASE WHEN kind = '' OR kind = 'j' AND json_valid(cell) THEN cell END} AS typed,
        len(fields) = count(*) FILTER (is_in_csv) OVER (PARTITION BY version, file_name, record_no)
            AND len(split(csv_text, '"')) % 2 = 1 AS is_whole
    FROM records JOIN table_columns USING (table_name)
)
SELECT version, table_name, any_value(fields[1]) AS entity_id,
    list((cell IS NOT NULL, typed) ORDER BY ordinal) AS typed_cells,
    max(typed.whole) FILTER (column_name = 'updated_date') AS updated,
    string_agg(coalesce(CASE
        WHEN kind = 'b' THEN typed.whole::BOOLEAN::VARCHAR
        WHEN kind = 't' THEN strftime(make_timestamp(typed.whole), '%Y-%m-%d %H:%M:%S.%f')
        WHEN kind = 'f' THEN printf('%.6f', round(typed.part * 1e6) / 1e6 + 0.0::DOUBLE)
        WHEN regexp_matches(typed.text, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
        ELSE coalesce(typed.text, typed.whole::VARCHAR) END, ''), ',' ORDER BY ordinal) AS row_text,
    count(*) - count(cell) AS n_nulls, coalesce(sum(length(cell)) FILTER (kind = ''), 0) AS text_chars
FROM cells GROUP BY version, table_name, file_name, record_no
QUALIFY bool_and(bool_and(is_whole AND if(cell IS NULL, NOT is_required,
    typed.whole IS NOT NULL OR typed.part IS NOT NULL OR typed.text IS NOT NULL)))
    OVER (PARTITION BY version, file_name)
