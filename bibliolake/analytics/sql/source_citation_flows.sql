-- uses: current_works, citations
SELECT a.source_id AS citing_source_id, b.source_id AS cited_source_id, count(*) AS n_citations,
       count(*) / sum(count(*)) OVER (PARTITION BY a.source_id) AS share,
       avg(a.publication_year::BIGINT - b.publication_year) AS mean_age
FROM citations JOIN current_works a ON a.work_id = citing_id
JOIN current_works b ON b.work_id = cited_id
WHERE a.source_id IS NOT NULL AND b.source_id IS NOT NULL GROUP BY a.source_id, b.source_id
