-- uses: work_authors
WITH RECURSIVE links AS (
    SELECT DISTINCT a.author_id AS one, b.author_id AS other
    FROM work_authors a JOIN work_authors b USING (work_id)
), labels(author_id, component_id) USING KEY (author_id) AS (
    SELECT DISTINCT author_id, author_id FROM work_authors
    UNION ALL
    SELECT other, min(news.component_id)
    FROM labels news JOIN links ON one = news.author_id
    JOIN recurring.labels so_far ON so_far.author_id = other
    WHERE news.component_id < so_far.component_id GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
