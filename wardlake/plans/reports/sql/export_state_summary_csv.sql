-- The text of the state export, record by record.
-- uses: state_summary
SELECT 1 AS line_no, 'state,total_hospitals,avg_rating,with_emergency,top_rated_count' AS line
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY total_hospitals DESC, state))::INT,
       concat(if(regexp_matches(state, '[,"\r\n]'), '"' || replace(state, '"', '""') || '"', state),
              ',', total_hospitals, ',', avg_rating, ',', with_emergency, ',', top_rated_count)
FROM state_summary
