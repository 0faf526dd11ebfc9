-- uses: snapshot_records
WITH versions AS (
    SELECT id AS author_id, updated, as_text(doc->>'$.last_known_institution.id') AS institution_id
    FROM snapshot_records WHERE entity = 'authors' AND id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY file_path DESC, line_no DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY updated)
            - row_number() OVER (PARTITION BY author_id, institution_id ORDER BY updated) AS run
    FROM versions
)
SELECT author_id, min(updated) AS valid_from,
       lead(min(updated)) OVER (PARTITION BY author_id ORDER BY min(updated)) AS valid_to,
       institution_id, count(*) AS n_versions
FROM runs GROUP BY author_id, institution_id, run
