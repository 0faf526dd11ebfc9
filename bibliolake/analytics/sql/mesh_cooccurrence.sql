-- uses: current_works
WITH headings AS (
    SELECT work_id, m->>'descriptor_ui' AS heading,
           bool_or(as_boolean(m->>'is_major_topic')) AS is_major
    FROM (SELECT work_id, unnest(elements(doc->'mesh')) AS m FROM current_works)
    WHERE heading != '' GROUP BY ALL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY heading) AS total,
           count(DISTINCT work_id) OVER () AS n_indexed
    FROM headings
)
SELECT a.heading AS descriptor_a, b.heading AS descriptor_b, count(*) AS n_works,
       count(*) FILTER (a.is_major AND b.is_major) AS n_major,
       count(*) * any_value(a.n_indexed) / any_value(a.total * b.total) AS lift
FROM counted a JOIN counted b USING (work_id) WHERE a.heading < b.heading
GROUP BY ALL HAVING n_works >= 2
