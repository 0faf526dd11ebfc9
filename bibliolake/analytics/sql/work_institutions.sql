-- uses: work_affiliations
SELECT DISTINCT work_id, institution_id FROM work_affiliations WHERE institution_id IS NOT NULL
