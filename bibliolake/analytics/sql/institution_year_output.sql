-- uses: works_rows, works_authorship_rows
SELECT institution_id, publication_year, count(DISTINCT id) AS n_works,
       count(DISTINCT author_id) AS n_authors
FROM works_rows JOIN works_authorship_rows ON work_id = id GROUP BY ALL
