-- uses: current_works, snapshot_records
SELECT ['publisher_year', 'publisher', '', 'all'][grouping(publisher, publication_year) + 1]
           AS grain,
       publisher, publication_year, count(*) AS n_works, count(is_oa) AS n_known,
       count(*) FILTER (is_oa) AS n_open, count(*) FILTER (oa_status = 'gold') AS n_gold,
       count(*) FILTER (oa_status = 'green') AS n_green, n_open / nullif(n_known, 0) AS open_share
FROM current_works
LEFT JOIN (SELECT id AS source_id, as_text(doc->>'publisher') AS publisher
           FROM snapshot_records WHERE entity = 'sources' AND is_first) USING (source_id)
GROUP BY ROLLUP (publisher, publication_year)
