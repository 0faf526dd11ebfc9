-- What each work's nested document must flatten to. The spelling of the document is not fixed.
-- uses: flattened_rows, table_columns
WITH kinds AS (SELECT table_name, list(kind ORDER BY ordinal) AS kinds FROM table_columns GROUP BY ALL)
SELECT cells[1] AS work_id,
    count(DISTINCT (cells[2], cells[3], cells[5]))
        FILTER (table_name = 'works_authorships' AND cells[4] IS NOT NULL)
        + count(*) FILTER (table_name = 'works_authorships' AND cells[4] IS NULL) AS n_authorships,
    count(*) - 1 AS n_child_rows,
    sum(list_sum(list_transform(cells, lambda cell, place: if(kinds[place] = '', length(cell), 0)))
        )::BIGINT AS text_chars
FROM flattened_rows JOIN kinds USING (table_name)
WHERE is_current AND table_name LIKE 'works%' GROUP BY ALL
