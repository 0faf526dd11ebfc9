-- uses: citations
WITH compared AS (
    SELECT focal.cited_id AS work_id, focal.citing_id, count(also.cited_id) > 0 AS together
    FROM citations focal JOIN citations earlier ON earlier.citing_id = focal.cited_id
    LEFT JOIN citations also
        ON also.citing_id = focal.citing_id AND also.cited_id = earlier.cited_id
    GROUP BY ALL
)
SELECT work_id, count(*) FILTER (together) AS n_with, count(*) FILTER (NOT together) AS n_without,
       (n_without - n_with) / count(*) AS disruption
FROM compared GROUP BY work_id
