-- uses: work_tags, current_works, snapshot_records
SELECT concept_id,
       row_number() OVER (PARTITION BY concept_id ORDER BY cited_by_count DESC, work_id)::INTEGER
           AS place,
       as_text(c.doc->>'display_name') AS concept_name, work_id, title, cited_by_count
FROM work_tags JOIN current_works USING (work_id)
LEFT JOIN (FROM snapshot_records WHERE entity = 'concepts' AND is_first) c ON id = concept_id
WHERE cited_by_count IS NOT NULL QUALIFY place <= 10
