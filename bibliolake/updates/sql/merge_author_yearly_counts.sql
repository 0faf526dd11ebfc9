-- uses: record_items, snapshot_records
WITH versions AS (
    SELECT i.id AS author_id, as_int(item->>'year') AS year, i.folder_date,
           [as_int(item->>'works_count'), as_int(item->>'cited_by_count'),
            as_int(item->>'oa_works_count')] AS counts,
           row_number() OVER (ORDER BY updated NULLS FIRST, file_path, line_no, place) AS recency
    FROM record_items i JOIN snapshot_records USING (entity, file_path, line_no)
    WHERE entity = 'authors' AND key = 'counts_by_year'
), winners AS (
    SELECT author_id, year, arg_max(counts, recency) AS merged,
           arg_max(counts, recency) FILTER (folder_date < DATE '2023-06-01') AS base
    FROM versions WHERE year IS NOT NULL GROUP BY ALL
)
SELECT author_id, year, merged[1] AS works_count, merged[2] AS cited_by_count,
       merged[3] AS oa_works_count,
       CASE WHEN base IS NULL THEN 'inserted' WHEN base IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS action
FROM winners
