-- uses: current_works, work_fields
SELECT work_id, field_id, publication_year, cited_by_count, count(*) OVER cohort AS cohort_size,
       cited_by_count / nullif(avg(cited_by_count) OVER cohort, 0) AS relative_citations,
       (rank() OVER (cohort ORDER BY cited_by_count) - 1) / count(*) OVER cohort AS share_below
FROM current_works JOIN work_fields USING (work_id)
WHERE publication_year IS NOT NULL AND cited_by_count IS NOT NULL
WINDOW cohort AS (PARTITION BY field_id, publication_year)
