-- uses: listed_ancestors
WITH RECURSIVE reached(concept_id, ancestor_id, hops) USING KEY (concept_id, ancestor_id) AS (
    SELECT concept_id, ancestor_id, 1 FROM listed_ancestors
    UNION ALL
    SELECT DISTINCT r.concept_id, up.ancestor_id, r.hops + 1
    FROM reached r JOIN listed_ancestors up ON up.concept_id = r.ancestor_id
    ANTI JOIN recurring.reached seen
        ON seen.concept_id = r.concept_id AND seen.ancestor_id = up.ancestor_id
)
FROM reached WHERE concept_id != ancestor_id
