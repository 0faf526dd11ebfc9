-- uses: current_works, citations
WITH counted AS (
    SELECT work_id, source_id, publication_year + unnest([1, 2]) AS year
    FROM current_works WHERE source_id IS NOT NULL AND publication_year IS NOT NULL
), dated AS (
    SELECT cited_id AS work_id, publication_year AS year, citing_id
    FROM citations JOIN current_works ON current_works.work_id = citing_id
)
SELECT source_id, year, count(DISTINCT work_id) AS n_works, count(citing_id) AS n_citations,
       n_citations / n_works AS citedness
FROM counted LEFT JOIN dated USING (work_id, year) GROUP BY source_id, year
