-- uses: record_items, table_columns
SELECT table_name, column_name AS field_name, count(*) AS n_objects,
       count(DISTINCT id) AS n_entities
FROM (SELECT entity || '_' || key AS table_name, id, unnest(json_keys(item)) AS column_name
      FROM record_items WHERE entity != 'works' AND key IN ('ids', 'geo', 'counts_by_year'))
ANTI JOIN table_columns USING (table_name, column_name)
WHERE table_name != 'sources_ids' GROUP BY ALL
