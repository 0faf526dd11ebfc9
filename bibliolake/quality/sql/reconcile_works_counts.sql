-- uses: snapshot_records, current_works, work_authors, work_institutions, work_tags
WITH credited AS (
    SELECT 'authors' AS entity, author_id AS id, work_id FROM work_authors
    UNION ALL SELECT 'institutions', institution_id, work_id FROM work_institutions
    UNION ALL SELECT 'concepts', concept_id, work_id FROM work_tags
    UNION ALL SELECT 'sources', source_id, work_id FROM current_works
)
SELECT entity, id AS entity_id, any_value(as_int(doc->>'works_count')) AS stated_count,
       count(work_id) AS n_works, stated_count - n_works AS difference
FROM snapshot_records LEFT JOIN credited USING (entity, id)
WHERE if(entity = 'authors', is_current, is_first) AND entity NOT IN ('works', 'publishers')
GROUP BY entity, id
