-- The rows of all 31 tables as lists of unconverted text, and the record that each came from.
-- uses: snapshot_records, record_items, table_names
WITH roots AS (
    SELECT entity AS table_name, file_path, line_no, folder_date, is_current, CASE entity
        WHEN 'works' THEN doc->>['id', 'doi', 'title', 'display_name', 'publication_year',
            'publication_date', 'type', 'cited_by_count', 'is_retracted', 'is_paratext',
            'cited_by_api_url']
        WHEN 'authors' THEN (doc->>['id', 'orcid', 'display_name'])
            || [as_json(doc->'display_name_alternatives')]
            || (doc->>['works_count', 'cited_by_count', '$.last_known_institution.id',
                'works_api_url', 'updated_date'])
        WHEN 'concepts' THEN doc->>['id', 'wikidata', 'display_name', 'level', 'description',
            'works_count', 'cited_by_count', 'image_url', 'image_thumbnail_url', 'works_api_url',
            'updated_date']
        WHEN 'institutions' THEN (doc->>['id', 'ror', 'display_name', 'country_code', 'type',
                'homepage_url', 'image_url', 'image_thumbnail_url'])
            || [as_json(doc->'display_name_acroynyms'), as_json(doc->'display_name_alternatives')]
            || (doc->>['works_count', 'cited_by_count', 'works_api_url', 'updated_date'])
        WHEN 'publishers' THEN (doc->>['id', 'display_name'])
            || [as_json(doc->'alternate_titles'), as_json(doc->'country_codes')]
            || (doc->>['hierarchy_level', 'parent_publisher', 'works_count', 'cited_by_count',
                'sources_api_url', 'updated_date'])
        WHEN 'sources' THEN (doc->>['id', 'issn_l']) || [as_ascii_json(doc->'issn')]
            || (doc->>['display_name', 'publisher', 'works_count', 'cited_by_count', 'is_oa',
                'is_in_doaj', 'homepage_url', 'works_api_url', 'updated_date'])
        END AS texts
    FROM snapshot_records WHERE is_kept
), named_items AS (
    SELECT *, entity || '_' || CASE key
        WHEN 'primary_location' THEN 'primary_locations'
        WHEN 'best_oa_location' THEN 'best_oa_locations'
        WHEN 'associated_insitutions' THEN 'associated_institutions'
        ELSE key END AS table_name,
        list_filter(item->>'$.institutions[*].id', lambda i: i != '') AS places
    FROM record_items
), fanned AS (
    SELECT *, unnest(if(key = 'authorships' AND len(places) > 0, places, [NULL])) AS institution
    FROM named_items SEMI JOIN table_names USING (table_name)
), children AS (
    SELECT table_name, file_path, line_no, folder_date, is_current, [id] || CASE
        WHEN key LIKE '%location%' THEN
            item->>['$.source.id', 'landing_page_url', 'pdf_url', 'is_oa', 'version', 'license']
        WHEN key = 'authorships' THEN [item->>'author_position', item->>'$.author.id', institution,
            item->>'raw_affiliation_string']
        WHEN key = 'biblio' THEN item->>['volume', 'issue', 'first_page', 'last_page']
        WHEN key IN ('concepts', 'related_concepts') THEN item->>['id', 'score']
        WHEN key = 'mesh' THEN item->>['descriptor_ui', 'descriptor_name', 'qualifier_ui',
            'qualifier_name', 'is_major_topic']
        WHEN key = 'open_access' THEN
            item->>['is_oa', 'oa_status', 'oa_url', 'any_repository_has_fulltext']
        WHEN key IN ('referenced_works', 'related_works') THEN [item->>'$']
        WHEN key = 'counts_by_year' THEN
            item->>['year', 'works_count', 'cited_by_count', 'oa_works_count']
        WHEN key = 'ancestors' THEN [item->>'id']
        WHEN key LIKE 'associated%' THEN item->>['id', 'relationship']
        WHEN key = 'geo' THEN item->>['city', 'geonames_city_id', 'region', 'country_code',
            'country', 'latitude', 'longitude']
        WHEN entity = 'works' THEN item->>['canonical', 'doi', 'mag', 'pmid', 'pmcid']
        WHEN entity = 'authors' THEN
            item->>['canonical', 'orcid', 'scopus', 'twitter', 'wikipedia', 'mag']
        WHEN entity = 'concepts' THEN (item->>['canonical', 'wikidata', 'wikipedia'])
            || [as_json(item->'umls_aui'), as_json(item->'umls_cui'), item->>'mag']
        WHEN entity = 'institutions' THEN
            item->>['canonical', 'ror', 'grid', 'wikipedia', 'wikidata', 'mag']
        WHEN entity = 'publishers' THEN item->>['canonical', 'ror', 'wikidata']
        WHEN entity = 'sources' THEN (item->>['canonical', 'issn_l'])
            || [as_ascii_json(item->'issn')] || (item->>['mag', 'wikidata', 'fatcat'])
        END AS texts
    FROM fanned
    WHERE key IN ('biblio', 'ids', 'mesh', 'open_access', 'counts_by_year', 'geo')
       OR texts[if(key = 'authorships', 3, 2)] != ''
)
SELECT * EXCLUDE (texts), list_transform(texts, lambda t: as_text(t)) AS cells
FROM (FROM roots UNION ALL FROM children)
