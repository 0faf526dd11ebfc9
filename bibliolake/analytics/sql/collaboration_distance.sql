-- uses: work_institutions, snapshot_records, current_works
WITH sites AS (
    SELECT work_id, id, as_double(doc->>'$.geo.latitude') AS lat,
           as_double(doc->>'$.geo.longitude') AS lon
    FROM work_institutions JOIN snapshot_records ON id = institution_id
    WHERE entity = 'institutions' AND is_first AND abs(lat) <= 90 AND abs(lon) <= 180
), points AS (
    SELECT work_id, id, count(*) OVER (PARTITION BY work_id) AS n_located,
           [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
            sin(radians(lat))] AS xyz
    FROM sites
)
SELECT work_id, publication_year, n_located, max(km) AS max_km, avg(km) AS mean_km
FROM (SELECT work_id, a.n_located, 2 * 6371 * asin(least(list_distance(a.xyz, b.xyz) / 2, 1)) AS km
      FROM points a JOIN points b USING (work_id) WHERE a.id < b.id)
JOIN current_works USING (work_id) GROUP BY ALL
