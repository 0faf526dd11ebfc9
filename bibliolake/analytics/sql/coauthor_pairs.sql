-- uses: work_authors, current_works
WITH teams AS (SELECT *, count(*) OVER (PARTITION BY work_id) AS size FROM work_authors)
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS n_works,
       sum(1 / (a.size - 1)) AS weight, min(publication_year) AS first_year,
       max(publication_year) AS last_year
FROM teams a JOIN teams b USING (work_id) JOIN current_works USING (work_id)
WHERE a.author_id < b.author_id GROUP BY ALL HAVING n_works >= 2
