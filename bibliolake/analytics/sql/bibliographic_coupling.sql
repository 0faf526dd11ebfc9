-- uses: work_references
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY citing_id) AS total FROM work_references)
SELECT a.citing_id AS work_a, b.citing_id AS work_b, count(*) AS n_shared,
       count(*) / (any_value(a.total + b.total) - count(*)) AS overlap
FROM counted a JOIN counted b USING (cited_id) WHERE a.citing_id < b.citing_id
GROUP BY ALL HAVING n_shared >= 5 AND overlap >= 0.5
