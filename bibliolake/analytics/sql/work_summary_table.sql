-- uses: current_works, work_countries, snapshot_records
WITH works AS (
    SELECT *, list_filter(doc->>'$.authorships[*].author.id', lambda a: a != '') AS byline
    FROM current_works
)
SELECT work_id, title, publication_year, oa_status, source_id,
       as_text(s.doc->>'display_name') AS source_name, as_text(s.doc->>'publisher') AS publisher,
       coalesce(list_unique(byline), 0)::BIGINT AS n_authors, byline[1] AS first_author_id,
       as_text(a.doc->>'display_name') AS first_author_name, countries
FROM works
LEFT JOIN (FROM snapshot_records WHERE entity = 'sources' AND is_first) s ON s.id = source_id
LEFT JOIN (FROM snapshot_records WHERE entity = 'authors' AND is_current) a ON a.id = byline[1]
LEFT JOIN (SELECT work_id, string_agg(country, ',' ORDER BY country) AS countries
           FROM work_countries GROUP BY ALL) USING (work_id)
