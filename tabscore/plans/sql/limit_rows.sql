-- The 1000 smallest ids, repeats counted.
SELECT resp_id FROM survey_rows ORDER BY resp_id LIMIT 1000
