-- Every download's effort, progress and outcome.
-- uses: parsed_responses, reached_pages
WITH effort AS (
    SELECT pull_id, dataset, count(*) AS responses,
           count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (NOT good) AS bad_responses
    FROM parsed_responses GROUP BY ALL
), progress AS (
    SELECT pull_id, dataset, count(*) AS pages, sum(size)::BIGINT AS records, bool_or(is_last) AS finished,
           arg_max(declared_count, page_offset) AS declared_count, list(DISTINCT declared_count) AS totals
    FROM reached_pages GROUP BY ALL
)
SELECT effort.*, coalesce(pages, 0) AS pages, coalesce(records, 0) AS records, declared_count,
       CASE WHEN finished IS NOT TRUE THEN 'failed' WHEN totals <> [records] THEN 'drift' ELSE 'complete'
       END AS outcome
FROM effort LEFT JOIN progress USING (pull_id, dataset)
