-- uses: current_works, citations
SELECT work_id, cited_by_count AS stated_count, coalesce(received, 0) AS n_citations,
       coalesce(made, 0) AS n_references, stated_count - n_citations AS difference
FROM current_works
LEFT JOIN (SELECT cited_id AS work_id, count(*) AS received FROM citations GROUP BY ALL)
    USING (work_id)
LEFT JOIN (SELECT citing_id AS work_id, count(*) AS made FROM citations GROUP BY ALL)
    USING (work_id)
