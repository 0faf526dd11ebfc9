-- uses: work_references, current_works
FROM work_references WHERE cited_id IN (SELECT work_id FROM current_works)
