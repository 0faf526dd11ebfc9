-- uses: current_works, citations
WITH RECURSIVE reached(work_id, hops, retracted_id) USING KEY (work_id) AS (
    SELECT work_id, 0, work_id FROM current_works WHERE as_boolean(doc->>'is_retracted')
    UNION ALL
    SELECT citing_id, min(hops) + 1, min(retracted_id)
    FROM reached JOIN citations ON cited_id = work_id
    WHERE citing_id NOT IN (SELECT work_id FROM recurring.reached) GROUP BY citing_id
)
FROM reached
