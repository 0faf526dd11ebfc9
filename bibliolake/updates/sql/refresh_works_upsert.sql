-- uses: current_works, snapshot_records, flattened_rows
SELECT work_id, CASE WHEN w.folder_date < DATE '2023-06-01' THEN 'kept'
                     WHEN first_folder < DATE '2023-06-01' THEN 'replaced'
                     ELSE 'inserted' END AS action,
       updated AS updated_date, title, cited_by_count,
       count(*) FILTER (table_name = 'works_authorships') AS n_authorships,
       count(*) FILTER (table_name = 'works_referenced_works') AS n_references,
       count(*) - 1 AS n_child_rows
FROM current_works w
JOIN (SELECT id AS work_id, min(folder_date) AS first_folder FROM snapshot_records
      WHERE entity = 'works' GROUP BY ALL) USING (work_id)
JOIN flattened_rows ON cells[1] = work_id AND is_current AND table_name LIKE 'works%'
GROUP BY ALL
