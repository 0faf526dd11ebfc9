-- uses: citations
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY cited_id) AS total FROM citations)
SELECT a.cited_id AS work_a, b.cited_id AS work_b, count(*) AS n_citing,
       count(*) / sqrt(any_value(a.total * b.total)) AS similarity
FROM counted a JOIN counted b USING (citing_id) WHERE a.cited_id < b.cited_id
GROUP BY ALL HAVING n_citing >= 3
