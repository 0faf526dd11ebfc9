-- uses: work_tags, listed_ancestors, current_works
WITH counted AS (
    SELECT work_id, concept_id, bool_or(is_direct) AS is_direct
    FROM (SELECT work_id, concept_id, true AS is_direct FROM work_tags
          UNION ALL
          SELECT work_id, ancestor_id, false FROM work_tags NATURAL JOIN listed_ancestors)
    GROUP BY ALL
)
SELECT concept_id, publication_year, count(*) FILTER (is_direct) AS n_direct, count(*) AS n_works,
       coalesce(sum(cited_by_count), 0)::BIGINT AS n_citations
FROM counted JOIN current_works USING (work_id) GROUP BY ALL
