-- Hospitals per state and type, and their share of the state.
-- uses: shown_hospitals
SELECT state, upper(rtrim(hospital_type, ' ')) AS hospital_type, count(*) AS hospital_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_pct
FROM shown_hospitals WHERE state IS NOT NULL GROUP BY 1, 2
