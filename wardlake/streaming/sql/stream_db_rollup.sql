-- Five-minute windows. A sample received over ten minutes after its window's end is only counted.
-- uses: usable_samples
WITH judged AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, sampled_at) AS window_start,
           received_at > window_start + INTERVAL 15 MINUTES AS late
    FROM usable_samples
)
SELECT resource, metric, window_start,
       count(*) FILTER (NOT late) AS samples,
       count(*) FILTER (late) AS late_samples,
       avg(reading) FILTER (NOT late) AS avg_reading,
       max(reading) FILTER (NOT late) AS max_reading,
       sum(reading) FILTER (NOT late) AS sum_reading
FROM judged GROUP BY ALL
