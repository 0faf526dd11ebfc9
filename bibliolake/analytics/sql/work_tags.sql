-- uses: current_works
SELECT DISTINCT * FROM (SELECT work_id, unnest(doc->>'$.concepts[*].id') AS concept_id
                        FROM current_works)
WHERE concept_id != ''
