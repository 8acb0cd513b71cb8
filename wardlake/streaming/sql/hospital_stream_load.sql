-- However the records arrive, the stream ends with the master of the batch load.
-- uses: hospital_load
SELECT * FROM hospital_load
