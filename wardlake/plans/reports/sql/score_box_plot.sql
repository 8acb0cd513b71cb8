-- The five-number summary of every measure's scores. Quartiles of whole cents are exact as doubles.
-- uses: shown_metrics
SELECT measure_id, count(*) AS scored_count, min(score) AS min_score,
       (quantile_cont((100 * score)::BIGINT, 0.25) / 100)::DECIMAL(10, 4) AS q1,
       (quantile_cont((100 * score)::BIGINT, 0.5) / 100)::DECIMAL(10, 4) AS median,
       (quantile_cont((100 * score)::BIGINT, 0.75) / 100)::DECIMAL(10, 4) AS q3,
       max(score) AS max_score
FROM shown_metrics WHERE score IS NOT NULL GROUP BY measure_id
