-- uses: current_works
WITH RECURSIVE identifiers AS (
    SELECT work_id, unnest([
        'doi ' || nullif(rtrim(lower(regexp_extract(doc->>'doi', '(?s)10\..*')), ' '), ''),
        'mag ' || as_bigint(doc->>'$.ids.mag'), 'pmid ' || as_text(doc->>'$.ids.pmid')]) AS mark
    FROM current_works
), links AS (
    SELECT DISTINCT a.work_id, b.work_id AS other FROM identifiers a JOIN identifiers b USING (mark)
), reached AS (
    FROM links
    UNION
    SELECT r.work_id, links.other FROM reached r JOIN links ON links.work_id = r.other
)
SELECT work_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY ALL HAVING cluster_size > 1
