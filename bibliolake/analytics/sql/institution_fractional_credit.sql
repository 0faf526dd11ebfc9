-- uses: work_affiliations, current_works
WITH counted AS (
    SELECT *, count(DISTINCT author_id) OVER (PARTITION BY work_id) AS n_authors,
           count(institution_id) OVER (PARTITION BY work_id, author_id) AS n_places
    FROM work_affiliations
), shares AS (
    SELECT *, 1 / n_authors / greatest(n_places, 1) AS share
    FROM counted WHERE institution_id IS NOT NULL OR n_places = 0
)
SELECT institution_id, count(DISTINCT work_id) AS n_works, sum(share) AS credit,
       sum(share * coalesce(cited_by_count, 0)) AS citation_credit
FROM shares JOIN current_works USING (work_id) GROUP BY ALL
