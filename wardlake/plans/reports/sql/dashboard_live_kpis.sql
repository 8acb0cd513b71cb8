-- The headline figures from the state summary, beside the true mean rating.
-- uses: state_summary
SELECT (SELECT count(*) FROM hospitals) AS total_hospitals,
       (SELECT coalesce(sum(with_emergency), 0)::BIGINT FROM state_summary) AS with_emergency,
       (SELECT sum(avg_rating * total_hospitals) / sum(total_hospitals)
        FROM state_summary WHERE avg_rating > 0) AS weighted_avg_rating,
       (SELECT avg(overall_rating) FROM hospitals WHERE state IS NOT NULL) AS exact_avg_rating
