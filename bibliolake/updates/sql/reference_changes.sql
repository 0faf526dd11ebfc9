-- uses: snapshot_records, current_works
WITH both_releases AS (
    SELECT work_id, earlier.doc AS old_doc, current_works.doc AS new_doc
    FROM (SELECT id AS work_id,
                 first(doc ORDER BY updated DESC NULLS LAST, file_path DESC, line_no DESC) AS doc
          FROM snapshot_records WHERE entity = 'works' AND folder_date < DATE '2023-06-01'
          GROUP BY ALL) earlier
    JOIN current_works USING (work_id)
), listed AS (
    SELECT work_id, unnest(old_doc->>'$.referenced_works[*]') AS referenced_work_id,
           'removed' AS change
    FROM both_releases
    UNION
    SELECT work_id, unnest(new_doc->>'$.referenced_works[*]'), 'added' FROM both_releases
)
SELECT work_id, referenced_work_id, any_value(change) AS change
FROM listed WHERE referenced_work_id != '' GROUP BY ALL HAVING count(*) = 1
