-- uses: work_affiliations, current_works
SELECT author_id, institution_id, min(publication_year) AS first_year,
       max(publication_year) AS last_year, count(DISTINCT work_id) AS n_works
FROM (SELECT author_id, institution_id, publication_year, work_id, publication_year - dense_rank()
          OVER (PARTITION BY author_id, institution_id ORDER BY publication_year) AS spell
      FROM work_affiliations JOIN current_works USING (work_id)
      WHERE institution_id IS NOT NULL AND publication_year IS NOT NULL)
GROUP BY author_id, institution_id, spell
