-- uses: snapshot_records
WITH members AS (
    SELECT entity, folder_date, key AS field_name, type = 'NULL' AS is_null
    FROM (SELECT entity, folder_date, doc FROM snapshot_records), json_each(doc)
)
SELECT entity, field_name, count(*) AS n_present, count(*) FILTER (is_null) AS n_null,
       any_value(n_records) - count(*) AS n_absent, min(folder_date) AS first_seen,
       max(folder_date) AS last_seen
FROM members
JOIN (SELECT entity, count(*) AS n_records FROM snapshot_records GROUP BY ALL) USING (entity)
GROUP BY ALL
