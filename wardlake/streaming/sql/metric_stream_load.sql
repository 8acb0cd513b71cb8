-- The merged metric table, with rows named by their origin instead of new ids.
-- uses: merged_metrics
SELECT if(inserted_from IS NULL, 'stored', 'inserted') AS origin, coalesce(inserted_from, metric_id) AS row_id,
       * EXCLUDE (metric_id, inserted_from)
FROM merged_metrics
