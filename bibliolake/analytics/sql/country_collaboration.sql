-- uses: work_countries
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY country) AS total FROM work_countries)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_works,
       count(*) / sqrt(any_value(a.total * b.total)) AS strength
FROM counted a JOIN counted b USING (work_id) WHERE a.country < b.country GROUP BY ALL
