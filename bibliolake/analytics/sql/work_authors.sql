-- uses: work_affiliations
SELECT DISTINCT work_id, author_id FROM work_affiliations
