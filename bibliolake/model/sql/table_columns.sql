-- The columns of the 31 tables. After a colon stands the kind: int, long, float, boolean,
-- timestamp or JSON. "!" marks a required column, and "-" one that no CSV file holds.
WITH layouts(table_names, spec) AS (VALUES
    (['works'], 'id! doi title display_name publication_year:i publication_date type '
        || 'cited_by_count:i is_retracted:b is_paratext:b cited_by_api_url '
        || 'abstract_inverted_index-:j'),
    (['works_primary_locations', 'works_locations', 'works_best_oa_locations'],
        'work_id source_id landing_page_url pdf_url is_oa:b version license'),
    (['works_authorships'],
        'work_id author_position author_id institution_id raw_affiliation_string'),
    (['works_biblio'], 'work_id! volume issue first_page last_page'),
    (['works_concepts'], 'work_id concept_id score:f'),
    (['works_ids'], 'work_id! canonical doi mag:l pmid pmcid'),
    (['works_mesh'],
        'work_id descriptor_ui descriptor_name qualifier_ui qualifier_name is_major_topic:b'),
    (['works_open_access'], 'work_id! is_oa:b oa_status oa_url any_repository_has_fulltext:b'),
    (['works_referenced_works'], 'work_id referenced_work_id'),
    (['works_related_works'], 'work_id related_work_id'),
    (['authors'], 'id! orcid display_name display_name_alternatives:j works_count:i '
        || 'cited_by_count:i last_known_institution works_api_url updated_date:t'),
    (['authors_ids'], 'author_id! canonical orcid scopus twitter wikipedia mag:l'),
    (['concepts'], 'id! wikidata display_name level:i description works_count:i cited_by_count:i '
        || 'image_url image_thumbnail_url works_api_url updated_date:t'),
    (['concepts_ancestors'], 'concept_id ancestor_id'),
    (['concepts_ids'], 'concept_id! canonical wikidata wikipedia umls_aui:j umls_cui:j mag:l'),
    (['concepts_related_concepts'], 'concept_id related_concept_id score:f'),
    (['institutions'], 'id! ror display_name country_code type homepage_url image_url '
        || 'image_thumbnail_url display_name_acroynyms:j display_name_alternatives:j '
        || 'works_count:i cited_by_count:i works_api_url updated_date:t'),
    (['institutions_associated_institutions'],
        'institution_id associated_institution_id relationship'),
    (['institutions_geo'],
        'institution_id! city geonames_city_id region country_code country latitude:f longitude:f'),
    (['institutions_ids'], 'institution_id! canonical ror grid wikipedia wikidata mag:l'),
    (['publishers'], 'id! display_name alternate_titles:j country_codes:j hierarchy_level:i '
        || 'parent_publisher works_count:i cited_by_count:i sources_api_url updated_date:t'),
    (['publishers_ids'], 'publisher_id canonical ror wikidata'),
    (['sources'], 'id! issn_l issn:j display_name publisher works_count:i cited_by_count:i '
        || 'is_oa:b is_in_doaj:b homepage_url works_api_url updated_date:t'),
    (['sources_ids'], 'source_id canonical issn_l issn:j mag:l wikidata fatcat')
), all_layouts AS (
    SELECT unnest(table_names) AS table_name, spec FROM layouts
    UNION ALL
    SELECT kind || 's_counts_by_year',
           kind || '_id! year!:i works_count:i cited_by_count:i oa_works_count:i'
    FROM unnest(['author', 'concept', 'institution', 'publisher', 'source']) AS kinds(kind)
), listed AS (
    SELECT table_name, unnest(split(spec, ' ')) AS entry,
           generate_subscripts(split(spec, ' '), 1) AS ordinal
    FROM all_layouts
)
SELECT table_name, ordinal::INTEGER AS ordinal, regexp_extract(entry, '^\w+') AS column_name,
       split_part(entry, ':', 2) AS kind, contains(entry, '!') AS is_required,
       NOT contains(entry, '-') AS is_in_csv
FROM listed
