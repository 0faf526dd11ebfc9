-- uses: current_works, citations
WITH RECURSIVE nodes AS (
    SELECT work_id, count(cited_id) AS made, count(*) OVER () AS n
    FROM current_works LEFT JOIN citations ON citing_id = work_id GROUP BY work_id
), ranks AS (
    SELECT *, 1 / n AS score, 0 AS step FROM nodes
    UNION ALL
    SELECT work_id, made, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(made = 0, score, 0)) OVER () / n),
           step + 1
    FROM ranks LEFT JOIN (SELECT cited_id AS work_id, sum(score / made) AS inflow
                          FROM ranks JOIN citations ON citing_id = work_id GROUP BY cited_id)
        USING (work_id)
    WHERE step < 20
)
SELECT work_id, score FROM ranks WHERE step = 20
