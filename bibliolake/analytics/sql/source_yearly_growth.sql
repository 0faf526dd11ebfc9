-- uses: record_items
WITH series AS (
    SELECT id AS source_id, as_int(item->>'year') AS year,
           first(as_int(item->>'works_count') ORDER BY place) AS works_count
    FROM record_items WHERE entity = 'sources' AND key = 'counts_by_year' GROUP BY ALL
)
SELECT a.source_id, a.year, a.works_count,
       max(b.works_count) FILTER (b.year = a.year::BIGINT - 1) AS previous_count,
       a.works_count / nullif(previous_count, 0) AS growth_ratio,
       coalesce(sum(b.works_count) FILTER (b.year >= a.year::BIGINT - 2), 0)::BIGINT
           AS three_year_sum,
       coalesce(sum(b.works_count), 0)::BIGINT AS running_total
FROM series a JOIN series b ON a.source_id = b.source_id AND b.year <= a.year
GROUP BY a.source_id, a.year, a.works_count
