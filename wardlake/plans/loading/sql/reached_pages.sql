-- The pages that each download reaches, one after another from offset 0.
-- uses: parsed_responses
WITH RECURSIVE good_pages AS (
    SELECT pull_id, dataset, page_offset, results, declared_count, len(results) AS size,
           len(results) = 0 OR page_offset::HUGEINT + len(results) >= declared_count AS is_last
    FROM parsed_responses
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY pull_id, dataset, page_offset ORDER BY attempt, response_id) = 1
), walk AS (
    SELECT * FROM good_pages WHERE page_offset = 0
    UNION ALL
    SELECT p.*
    FROM walk w JOIN good_pages p
      ON p.pull_id = w.pull_id AND p.dataset = w.dataset AND p.page_offset = w.page_offset + w.size
    WHERE NOT w.is_last
)
SELECT * FROM walk
