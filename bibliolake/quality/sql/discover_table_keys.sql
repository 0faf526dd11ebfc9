-- Tries every set of columns, as a bit mask.
-- uses: flattened_rows, table_columns, declared_keys
WITH unkeyed AS (
    SELECT table_name, list(column_name ORDER BY ordinal) AS names, list(kind ORDER BY ordinal) AS kinds
    FROM table_columns ANTI JOIN declared_keys USING (table_name) GROUP BY ALL
), distinct_rows AS (
    SELECT table_name, names, list_transform(cells, lambda cell, place: CASE kinds[place]
        WHEN 'i' THEN as_int(cell)::VARCHAR WHEN 'l' THEN as_bigint(cell)::VARCHAR
        WHEN 'f' THEN (as_float(cell) + 0)::VARCHAR WHEN 'b' THEN as_boolean(cell)::VARCHAR
        WHEN 't' THEN as_timestamp(cell)::VARCHAR ELSE cell END) AS typed, count(*) AS n
    FROM flattened_rows JOIN unkeyed USING (table_name) GROUP BY ALL
), projected AS (
    SELECT table_name, mask, n,
        list_filter(names, lambda name, place: (mask >> (place - 1)) % 2 = 1) AS chosen,
        list_filter(typed, lambda cell, place: (mask >> (place - 1)) % 2 = 1) AS shown
    FROM (SELECT *, unnest(range(1, 1 << len(names))) AS mask FROM distinct_rows)
), unique_sets AS (
    SELECT table_name, mask, chosen, count(*) FILTER (list_count(shown) < len(shown)) AS n_null_keys,
        count(*) AS n_distinct_rows, sum(n)::BIGINT AS n_rows
    FROM projected GROUP BY ALL HAVING count(DISTINCT shown) = count(*)
)
SELECT table_name, array_to_string(chosen, ',') AS key_columns, len(chosen)::INTEGER AS n_columns,
       n_null_keys, n_distinct_rows, n_rows
FROM unique_sets own WHERE NOT EXISTS (
    FROM unique_sets smaller WHERE smaller.table_name = own.table_name
        AND smaller.mask < own.mask AND smaller.mask & own.mask = smaller.mask)
