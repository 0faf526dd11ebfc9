-- uses: flattened_rows
SELECT cells[1] AS institution_id, cells[2] AS city, cells[3] AS geonames_city_id,
       cells[4] AS region, cells[5] AS country_code, cells[6] AS country,
       as_float(cells[7]) AS latitude, as_float(cells[8]) AS longitude
FROM flattened_rows WHERE table_name = 'institutions_geo'
