-- uses: work_authors, reconcile_citation_counts, citations
WITH ranked AS (
    SELECT author_id, n_citations AS cited,
           row_number() OVER (PARTITION BY author_id ORDER BY n_citations DESC) AS place
    FROM work_authors JOIN reconcile_citation_counts USING (work_id)
), own AS (
    SELECT a.author_id, count(*) AS n_own
    FROM citations JOIN work_authors a ON a.work_id = citing_id
    JOIN work_authors b ON b.work_id = cited_id AND b.author_id = a.author_id GROUP BY ALL
)
SELECT author_id, count(*) AS n_works, sum(cited)::BIGINT AS n_citations,
       coalesce(any_value(n_own), 0) AS n_self_citations,
       count(*) FILTER (cited >= place) AS h_index, count(*) FILTER (cited >= 10) AS i10_index
FROM ranked LEFT JOIN own USING (author_id) GROUP BY ALL
